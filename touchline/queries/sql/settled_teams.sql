SELECT *, wins + draws + losses AS played, prgc / nullif(prgp_, 0) AS att_style
FROM (SELECT DISTINCT * FROM {build_raw})
QUALIFY count(*) OVER (PARTITION BY league, season, team) = 1
