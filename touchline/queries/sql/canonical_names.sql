SELECT DISTINCT s.league, s.season, s.team, coalesce(a.canonical, s.team) AS canonical_name,
       a.alias IS NOT NULL AS listed, canonical_name != s.team AS changed
FROM stats_standard s
LEFT JOIN team_aliases a ON a.league = s.league AND a.alias = s.team
WHERE s.team IS NOT NULL
