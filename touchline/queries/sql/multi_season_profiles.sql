WITH means AS (
    SELECT league, team, count(*) AS seasons, min(season) AS first_season, max(season) AS last_season,
           avg(COLUMNS(* EXCLUDE (league, season, team)))
    FROM {standardize_features}
    GROUP BY league, team
),
gaps AS (SELECT *, score - avg(score) OVER (PARTITION BY league, team, feature) AS gap FROM {feature_scores}),
spreads AS (SELECT league, team, sqrt(sum(gap * gap) / count(DISTINCT season)) AS spread FROM gaps GROUP BY ALL)
SELECT * FROM means JOIN spreads USING (league, team)
