WITH teams AS (SELECT * FROM {score_vectors})
SELECT league, season, a.team, b.team AS neighbour, list_distance(a.vector, b.vector) AS distance
FROM teams a
JOIN teams b USING (league, season)
WHERE a.team != b.team
