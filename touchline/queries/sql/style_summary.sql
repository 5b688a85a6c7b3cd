WITH sizes AS (SELECT league, season, style_tag, count(DISTINCT team) AS teams FROM {tagged_scores} GROUP BY ALL)
SELECT league, season, style_tag, teams,
       (count(*) FILTER (profile > 1e-9))::INTEGER AS strong_features,
       (count(*) FILTER (profile < -1e-9))::INTEGER AS weak_features,
       avg(profile) AS avg_score,
       (row_number() OVER (
           PARTITION BY league, season ORDER BY round(avg(profile), 9) DESC NULLS LAST, style_tag
       ))::INTEGER AS place
FROM {style_profiles}
JOIN sizes USING (league, season, style_tag)
GROUP BY league, season, style_tag, teams
