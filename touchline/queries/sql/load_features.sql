SELECT league, season, team, true AS scaled, * EXCLUDE (league, season, team)
FROM {standardize_features}
WHERE season = 2024
UNION ALL
SELECT league, season, team, false, * EXCLUDE (league, season, team)
FROM {build_features}
WHERE season = 2024
