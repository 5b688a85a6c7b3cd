WITH cohorts AS (
    SELECT league, unnest([2020, 2021, 2022, 2023, 2024]) AS season FROM leagues
    UNION SELECT league, season FROM stats_standard
    UNION SELECT league, season FROM match_stats
),
merged AS (SELECT * FROM {build_raw}),
features AS (SELECT * FROM {build_features}),
conflicts AS (SELECT league, season, team FROM (SELECT DISTINCT * FROM merged) GROUP BY ALL HAVING count(*) > 1),
vectors AS (SELECT DISTINCT * EXCLUDE (team) FROM features)
SELECT league, season,
       (SELECT count(*) FROM stats_standard t WHERE t.league = c.league AND t.season = c.season) AS stat_rows,
       (SELECT count(*) FROM match_stats t WHERE t.league = c.league AND t.season = c.season) AS match_rows,
       (SELECT count(*) FROM merged t WHERE t.league = c.league AND t.season = c.season) AS raw_rows,
       (SELECT count(*) FROM conflicts t WHERE t.league = c.league AND t.season = c.season) AS set_aside,
       (SELECT count(*) FROM features t WHERE t.league = c.league AND t.season = c.season) AS teams,
       CASE WHEN league NOT IN (SELECT league FROM leagues) THEN 'unsupported_league'
            WHEN (league, season) NOT IN (SELECT league, season FROM stats_standard) THEN 'no_stats'
            WHEN (league, season) NOT IN (SELECT league, season FROM match_stats) THEN 'no_matches'
            WHEN (league, season) NOT IN (SELECT league, season FROM features) THEN 'no_valid_teams'
            WHEN (SELECT count(*) FROM vectors t WHERE t.league = c.league AND t.season = c.season) < 5
                THEN 'too_small_to_cluster'
            ELSE 'ok' END AS status
FROM cohorts c
