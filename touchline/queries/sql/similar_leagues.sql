WITH means AS (SELECT * FROM {league_means}),
distances AS (
    SELECT a.league, season, b.league AS neighbour, sqrt(sum(pow(a.mean - b.mean, 2))) AS distance
    FROM means a
    JOIN means b USING (season, feature)
    WHERE a.league != b.league
    GROUP BY ALL
)
SELECT league, season,
       (row_number() OVER (PARTITION BY league, season ORDER BY round(distance, 7), neighbour))::INTEGER AS place,
       neighbour, distance
FROM distances
QUALIFY place <= 3
