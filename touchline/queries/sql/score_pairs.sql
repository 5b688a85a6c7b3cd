WITH scores AS (SELECT * FROM {feature_scores})
SELECT later.*, earlier.score AS earlier_score
FROM scores later
JOIN scores earlier USING (league, team, feature)
WHERE earlier.season = later.season - 1
