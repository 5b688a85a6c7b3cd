SELECT * FROM match_stats WHERE game_id NOT IN (SELECT game_id FROM match_updates)
UNION ALL
SELECT * FROM {stream_match_upsert} WHERE game_id IN (SELECT game_id FROM match_updates)
