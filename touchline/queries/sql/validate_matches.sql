WITH games AS (
    SELECT *, count(*) AS copies,
           [home_points, away_points, home_goals, away_goals, home_xg, away_xg, home_ppda, away_ppda,
            home_deep_completions, away_deep_completions] AS measures
    FROM match_stats
    GROUP BY ALL
),
checked AS (
    SELECT game_id, league, season, copies,
           copies > 1 AS repeated,
           home_team IS NULL OR away_team IS NULL OR '' IN (home_team, away_team) AS missing_team,
           home_team = away_team AS same_team,
           len([m FOR m IN measures IF isfinite(m)]) < 10 AS missing_measure,
           len([m FOR m IN measures IF isfinite(m) AND m < 0]) > 0 AS negative_measure,
           home_points NOT IN (0, 1, 3) OR away_points NOT IN (0, 1, 3) AS odd_points,
           abs(home_points - [0, 1, 3][sign(home_goals - away_goals) + 2])
               + abs(away_points - [0, 1, 3][sign(away_goals - home_goals) + 2]) > 0 AS points_contradict_goals
    FROM games
)
SELECT game_id, problem, league, season, copies
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (game_id, league, season, copies)) INTO NAME problem VALUE applies)
WHERE applies
