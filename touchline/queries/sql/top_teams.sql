SELECT league, season, feature,
       (row_number() OVER (PARTITION BY league, season, feature ORDER BY round(score, 9) DESC, team))::INTEGER AS place,
       team, score
FROM {feature_scores}
QUALIFY place <= 3
