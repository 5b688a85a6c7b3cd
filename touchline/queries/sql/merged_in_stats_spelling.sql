WITH renamed AS (
    SELECT t.* REPLACE (n.stats_name AS team)
    FROM {season_totals} t
    JOIN {provider_names} n USING (league, season, team)
)
SELECT * FROM {merge_stat_tables} JOIN renamed USING (league, season, team)
