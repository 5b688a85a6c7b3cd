SELECT league, season, team,
       (row_number() OVER (PARTITION BY league, season, team ORDER BY round(distance, 7), neighbour))::INTEGER AS place,
       neighbour, distance
FROM {team_distances}
QUALIFY place <= 3
