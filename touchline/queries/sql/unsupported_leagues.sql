WITH source_rows AS (
    SELECT 'match_stats' AS source_table, league, season FROM match_stats
    UNION ALL SELECT 'stats_standard', league, season FROM stats_standard
    UNION ALL SELECT 'stats_shooting', league, season FROM stats_shooting
    UNION ALL SELECT 'stats_passing', league, season FROM stats_passing
    UNION ALL SELECT 'stats_possession', league, season FROM stats_possession
    UNION ALL SELECT 'stats_defense', league, season FROM stats_defense
)
SELECT source_table, league, count(*) AS row_count, min(season) AS first_season, max(season) AS last_season
FROM source_rows
WHERE league NOT IN (SELECT league FROM leagues)
GROUP BY source_table, league
