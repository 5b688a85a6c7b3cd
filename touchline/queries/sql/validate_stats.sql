WITH stat_rows AS (
    SELECT 'standard' AS stat_type, league, season, team, poss AS percentage, url,
           [players_used, age, poss, playing_time.mp, playing_time.minutes, performance.gls, performance.ast] AS numbers
    FROM stats_standard
    UNION ALL
    SELECT 'shooting', league, season, team, NULL, NULL,
           [players_used, standard.gls, standard.sh, standard.sot, standard.dist]
    FROM stats_shooting
    UNION ALL
    SELECT 'passing', league, season, team, NULL, NULL, [players_used, total.cmp, total.att, prgp]
    FROM stats_passing
    UNION ALL
    SELECT 'possession', league, season, team, poss, NULL,
           [players_used, poss, carries.carries, carries.prgc, carries.cpa]
    FROM stats_possession
    UNION ALL
    SELECT 'defense', league, season, team, challenges.tkl_pct, NULL,
           [players_used, tackles.tkl, tackles.tklw, tackles.def_3rd, tackles.mid_3rd, tackles.att_3rd, challenges.tkl,
            challenges.att, challenges.tkl_pct, blocks.blocks, blocks.sh, interceptions, clr, err]
    FROM stats_defense
),
teams AS (
    SELECT stat_type, league, season, team, count(*) AS copies, count(DISTINCT (numbers, url)) AS versions,
           count(*) FILTER (
               len([n FOR n IN numbers IF isfinite(n) AND n < 0]) > 0 OR isfinite(percentage) AND percentage > 100
           ) AS impossible
    FROM stat_rows
    GROUP BY stat_type, league, season, team
),
grid AS (
    SELECT league, season, team, bool_or(stat_type = 'standard') AS in_standard,
           unnest(['standard', 'shooting', 'passing', 'possession', 'defense']) AS wanted
    FROM teams
    GROUP BY league, season, team
)
SELECT g.wanted AS stat_type, g.league, g.season,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (g.team IS NULL), 0)::BIGINT AS null_team_rows,
       count(g.team) FILTER (copies > 1) AS repeated_teams,
       count(g.team) FILTER (versions > 1) AS conflicting_teams,
       count(g.team) FILTER (in_standard AND copies IS NULL) AS absent_teams,
       count(g.team) FILTER (NOT in_standard AND copies > 0) AS orphan_teams,
       coalesce(sum(impossible), 0)::BIGINT AS impossible_rows
FROM grid g
LEFT JOIN teams t
    ON t.stat_type = g.wanted AND t.league = g.league AND t.season = g.season AND t.team IS NOT DISTINCT FROM g.team
GROUP BY g.wanted, g.league, g.season
