SELECT league, season, team, played, played - playing_time_mp AS match_gap, goals - performance_gls AS goal_gap,
       CASE WHEN match_gap IS NULL THEN 'unknown' WHEN match_gap = 0 THEN 'complete'
            WHEN match_gap < 0 THEN 'matches_missing' ELSE 'matches_extra' END AS verdict
FROM {settled_teams}
