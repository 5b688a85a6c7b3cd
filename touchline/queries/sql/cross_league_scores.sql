SELECT league, season, team,
       if(
           stddev_pop(COLUMNS(* EXCLUDE (league, season, team))) OVER peers
               <= 1e-12 * abs(avg(COLUMNS(* EXCLUDE (league, season, team))) OVER peers),
           0,
           (COLUMNS(* EXCLUDE (league, season, team)) - avg(COLUMNS(* EXCLUDE (league, season, team))) OVER peers)
               / stddev_pop(COLUMNS(* EXCLUDE (league, season, team))) OVER peers
       )
FROM {build_features}
WINDOW peers AS (PARTITION BY season)
