WITH sides AS (
    SELECT game_id, league, season, kickoff, 'home' AS side, home_team AS team, home_points AS pts,
           home_goals AS goals, away_goals AS goals_against, home_xg AS xg, away_xg AS xga,
           home_ppda AS ppda, away_ppda AS ppda_allowed,
           home_deep_completions AS deep_completions, away_deep_completions AS deep_allowed
    FROM {match_stats}
    UNION ALL
    SELECT game_id, league, season, kickoff, 'away', away_team, away_points, away_goals, home_goals,
           away_xg, home_xg, away_ppda, home_ppda, away_deep_completions, home_deep_completions
    FROM {match_stats}
)
SELECT * REPLACE (
           if(isfinite(xg), xg, NULL) AS xg,
           if(isfinite(xga), xga, NULL) AS xga,
           if(isfinite(ppda), ppda, NULL) AS ppda,
           if(isfinite(ppda_allowed), ppda_allowed, NULL) AS ppda_allowed
       ),
       if(pts = 3, 1, 0) AS win, if(pts = 1, 1, 0) AS draw, if(pts = 0, 1, 0) AS loss
FROM sides
