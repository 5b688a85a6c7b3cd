WITH gaps AS (
    SELECT *, score - avg(score) OVER (PARTITION BY league, season, feature, style_tag) AS to_tag,
           score - avg(score) OVER (PARTITION BY league, season, feature) AS to_all
    FROM {tagged_scores}
)
SELECT league, season, count(DISTINCT team) AS teams, count(DISTINCT style_tag) AS styles,
       sum(to_tag * to_tag) AS inertia, sum(to_all * to_all) AS total_scatter,
       if(total_scatter > 1e-9, 1 - inertia / total_scatter, NULL) AS explained
FROM gaps
GROUP BY league, season
