WITH tags AS (SELECT DISTINCT * FROM style_tags),
means AS (
    SELECT d.league, d.season, d.team, own.style_tag, other.style_tag AS other_tag, avg(distance) AS mean
    FROM {team_distances} d
    JOIN tags own ON own.league = d.league AND own.season = d.season AND own.team = d.team
    JOIN tags other ON other.league = d.league AND other.season = d.season AND other.team = d.neighbour
    GROUP BY ALL
),
teams AS (
    SELECT league, season, team, style_tag,
           min(mean) FILTER (other_tag = style_tag) AS a, min(mean) FILTER (other_tag != style_tag) AS b
    FROM means
    GROUP BY ALL
)
SELECT league, season, team, style_tag,
       if(a IS NULL OR greatest(a, b) = 0, 0, (b - a) / greatest(a, b)) AS silhouette,
       avg(silhouette) OVER (PARTITION BY league, season) AS cohort_silhouette
FROM teams
WHERE b IS NOT NULL
