SELECT league, season, feature, count(*) AS teams, avg(score) AS mean
FROM {feature_scores with standardize_features as cross_league_scores}
GROUP BY league, season, feature
