SELECT league, season, team, coalesce(COLUMNS(* EXCLUDE (league, season, team)), 0)
FROM {unfilled_features}
WHERE attack_eff IS NOT NULL
