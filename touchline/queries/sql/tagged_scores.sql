SELECT * FROM {feature_scores} JOIN (SELECT DISTINCT * FROM style_tags) USING (league, season, team)
