SELECT game_id, side, league, season, team,
       (row_number() OVER so_far)::INTEGER AS match_no,
       coalesce(sum(pts) OVER so_far, 0)::BIGINT AS pts_to_date,
       coalesce(sum(goals) OVER so_far, 0)::BIGINT AS goals_to_date,
       coalesce(sum(xg) OVER so_far, 0) AS xg_to_date,
       coalesce(sum(xga) OVER so_far, 0) AS xga_to_date,
       goals_to_date / nullif(xg_to_date, 0) AS attack_eff_to_date
FROM {team_match_rows with match_stats as distinct_games}
WHERE team IS NOT NULL
WINDOW so_far AS (PARTITION BY league, season, team ORDER BY kickoff, game_id, side DESC ROWS UNBOUNDED PRECEDING)
