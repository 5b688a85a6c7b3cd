UNPIVOT {standardize_features} ON COLUMNS(* EXCLUDE (league, season, team)) INTO NAME feature VALUE score
