SELECT league, season, team, list_value(*COLUMNS(* EXCLUDE (league, season, team))) AS vector
FROM {standardize_features}
