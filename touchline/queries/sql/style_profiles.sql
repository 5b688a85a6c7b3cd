WITH means AS (SELECT league, season, style_tag, feature, avg(score) AS mean_score FROM {tagged_scores} GROUP BY ALL)
SELECT *,
       if(
           stddev_samp(mean_score) OVER tags > 1e-9,
           (mean_score - avg(mean_score) OVER tags) / stddev_samp(mean_score) OVER tags,
           NULL
       ) AS profile
FROM means
WINDOW tags AS (PARTITION BY league, season, feature)
