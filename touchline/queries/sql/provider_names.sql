SELECT t.league, t.season, t.team, coalesce(min(a.alias), t.team) AS stats_name, count(a.alias) AS candidates
FROM (SELECT DISTINCT league, season, team FROM {team_match_rows} WHERE team IS NOT NULL) t
LEFT JOIN team_aliases a ON a.league = t.league AND a.canonical = t.team
GROUP BY t.league, t.season, t.team
