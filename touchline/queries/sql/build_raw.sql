WITH renamed AS (
    SELECT s.* REPLACE (coalesce(a.canonical, s.team) AS team)
    FROM {merge_stat_tables} s
    LEFT JOIN team_aliases a ON a.league = s.league AND a.alias = s.team
    WHERE s.league IN (SELECT league FROM leagues)
)
SELECT * FROM renamed JOIN {season_totals} USING (league, season, team)
