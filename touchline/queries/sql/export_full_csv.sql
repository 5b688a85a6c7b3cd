SELECT league, season, team,
       coalesce(COLUMNS('^(players_used_|age_|poss_|playing_time_.*|performance_.*)$'), 0),
       url_,
       coalesce(COLUMNS(* EXCLUDE (
           league, season, team, players_used_, age_, poss_, playing_time_mp, playing_time_minutes,
           performance_gls, performance_ast, url_
       )), 0)
FROM {kept_teams with build_raw as merged_in_stats_spelling}
