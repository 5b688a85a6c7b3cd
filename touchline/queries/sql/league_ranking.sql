WITH levels AS (SELECT league, season, teams, avg(mean) AS avg_score FROM {league_means} GROUP BY ALL)
SELECT later.*,
       (row_number() OVER (PARTITION BY later.season ORDER BY round(later.avg_score, 9) DESC, later.league))::INTEGER
           AS place,
       later.avg_score - earlier.avg_score AS score_change
FROM levels later
LEFT JOIN levels earlier ON earlier.league = later.league AND earlier.season = later.season - 1
