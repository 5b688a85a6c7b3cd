SELECT * FROM {season_totals with match_stats as distinct_games}
