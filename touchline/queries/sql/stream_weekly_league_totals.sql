SELECT league, date_trunc('week', make_timestamp(epoch_us(kickoff)))::DATE AS week_start, count(*) AS games,
       sum(coalesce(home_goals, 0) + coalesce(away_goals, 0))::BIGINT AS goals,
       sum(if(isfinite(home_xg), home_xg, 0) + if(isfinite(away_xg), away_xg, 0)) AS xg,
       count(*) FILTER (epoch_us(fetched_at) - epoch_us(kickoff) > 48 * 3600e6) AS late_games
FROM {distinct_games}
GROUP BY league, week_start
