SELECT league, season, played, count(*) AS teams, count(*) OVER (PARTITION BY league, season) > 1 AS uneven
FROM {kept_teams}
GROUP BY league, season, played
