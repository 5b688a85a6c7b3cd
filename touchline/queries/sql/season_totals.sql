SELECT league, season, team,
       sum(win)::BIGINT AS wins, sum(draw)::BIGINT AS draws, sum(loss)::BIGINT AS losses,
       coalesce(sum(pts), 0)::BIGINT AS pts,
       coalesce(sum(goals), 0)::BIGINT AS goals,
       coalesce(sum(goals_against), 0)::BIGINT AS goals_against,
       coalesce(sum(xg), 0) AS xg, coalesce(sum(xga), 0) AS xga,
       avg(ppda) AS ppda, avg(ppda_allowed) AS ppda_allowed,
       coalesce(sum(deep_completions), 0)::BIGINT AS deep_completions,
       coalesce(sum(deep_allowed), 0)::BIGINT AS deep_allowed
FROM {team_match_rows}
WHERE team IS NOT NULL
GROUP BY league, season, team
