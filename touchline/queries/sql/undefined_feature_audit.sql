WITH gaps AS (
    SELECT league, season, attack_eff IS NULL AS is_dropped, COLUMNS(* EXCLUDE (league, season, team)) IS NULL
    FROM {unfilled_features}
)
SELECT league, season, feature, count(*) AS teams, count(*) FILTER (is_dropped) AS dropped,
       count(*) FILTER (undefined AND NOT is_dropped) AS filled
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (league, season, is_dropped)) INTO NAME feature VALUE undefined)
GROUP BY league, season, feature
