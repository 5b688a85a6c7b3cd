SELECT league, season, team,
       sum(if(side = 'home', win + draw + loss, 0))::BIGINT AS home_played,
       sum(if(side = 'away', win + draw + loss, 0))::BIGINT AS away_played,
       sum(win) FILTER (side = 'home') / nullif(home_played, 0) AS home_win_rate,
       sum(win) FILTER (side = 'away') / nullif(away_played, 0) AS away_win_rate,
       avg(xg - xga) FILTER (side = 'home') AS home_xg_balance,
       avg(xg - xga) FILTER (side = 'away') AS away_xg_balance,
       home_xg_balance - away_xg_balance AS home_edge
FROM {team_match_rows}
WHERE team IS NOT NULL
GROUP BY league, season, team
