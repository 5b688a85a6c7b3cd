WITH teams AS (SELECT league, season, team, goals / xg AS attack_eff FROM {season_totals} WHERE xg != 0),
ranked AS (
    SELECT *, avg(attack_eff) OVER cohort AS mean, stddev_pop(attack_eff) OVER cohort AS deviation,
           row_number() OVER (cohort ORDER BY round(attack_eff, 9) DESC, team) AS place
    FROM teams
    WINDOW cohort AS (PARTITION BY league, season)
)
SELECT league, season, place::INTEGER AS place, team, attack_eff,
       if(deviation <= 1e-12 * abs(mean), 0, (attack_eff - mean) / deviation) AS score
FROM ranked
WHERE place <= 3
