SELECT league, season, feature, count(*) AS teams, avg(amount) AS mean_value, stddev_pop(amount) AS deviation,
       median(amount) AS median_value, min(amount) AS lowest, max(amount) AS highest
FROM {feature_values}
GROUP BY league, season, feature
