WITH scores AS (SELECT * FROM {feature_scores})
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS teams,
       if(least(stddev_pop(a.score), stddev_pop(b.score)) > 1e-9, corr(a.score, b.score), NULL) AS correlation
FROM scores a
JOIN scores b USING (league, season, team)
WHERE a.feature < b.feature
GROUP BY a.feature, b.feature
