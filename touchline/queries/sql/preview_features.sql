SELECT (row_number() OVER (ORDER BY league, season, team))::INTEGER AS row_no, *
FROM {standardize_features}
QUALIFY row_no <= 20
