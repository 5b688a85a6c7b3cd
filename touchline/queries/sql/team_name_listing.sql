WITH home AS (
    SELECT DISTINCT league, season, home_team AS team, true AS seen FROM match_stats WHERE home_team IS NOT NULL
),
names AS (SELECT * FROM {canonical_names} FULL JOIN home USING (league, season, team))
SELECT n.league, n.season, n.team, n.canonical_name IS NOT NULL AS in_stats, n.seen IS NOT NULL AS in_matches,
       in_stats AND partner.seen IS NULL AS needs_alias
FROM names n
LEFT JOIN home partner ON partner.league = n.league AND partner.season = n.season AND partner.team = n.canonical_name
