SELECT * EXCLUDE (is_update),
       CASE WHEN game_id NOT IN (SELECT game_id FROM match_stats) THEN 'inserted'
            WHEN is_update THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT *, false AS is_update FROM match_stats UNION ALL SELECT *, true FROM match_updates)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, is_update DESC) = 1
