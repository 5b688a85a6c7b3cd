WITH teams AS (SELECT * FROM {kept_teams}),
pairs AS (
    SELECT league, season, sum(abs(a.pts - b.pts)) AS differences
    FROM teams a
    JOIN teams b USING (league, season)
    GROUP BY league, season
)
SELECT league, season, count(*) AS teams, stddev_pop(coalesce(wins_perc, 0)) AS win_rate_deviation,
       stddev_pop(xg_balance) AS xg_balance_deviation,
       if(sum(pts) > 0, differences / (2 * count(*) * sum(pts)), NULL) AS points_gini
FROM teams
JOIN pairs USING (league, season)
GROUP BY league, season, differences
