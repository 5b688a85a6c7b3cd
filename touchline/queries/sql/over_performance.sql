SELECT league, season, team, goals - xg AS goals_over_xg, xga - goals_against AS goals_prevented,
       (rank() OVER (PARTITION BY league, season ORDER BY pts DESC))::INTEGER AS points_rank,
       (rank() OVER (PARTITION BY league, season ORDER BY round(xg - xga, 9) DESC))::INTEGER AS xg_rank,
       xg_rank - points_rank AS rank_gain
FROM {kept_teams}
