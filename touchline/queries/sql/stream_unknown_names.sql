WITH named AS (SELECT game_id, league, season, fetched_at, unnest([home_team, away_team]) AS team FROM match_stats)
SELECT league, season, team, count(DISTINCT game_id) AS games,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM named
SEMI JOIN leagues USING (league)
ANTI JOIN (SELECT league, season, canonical_name AS team FROM {canonical_names}) USING (league, season, team)
WHERE team IS NOT NULL
GROUP BY league, season, team
