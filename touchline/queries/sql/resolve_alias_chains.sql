WITH RECURSIVE moves AS (SELECT * FROM team_aliases WHERE alias != canonical),
walks AS (
    SELECT league, alias, alias AS reached, [alias] AS visited FROM team_aliases
    UNION ALL
    SELECT w.league, w.alias, m.canonical, list_append(w.visited, m.canonical)
    FROM walks w
    JOIN moves m ON m.league = w.league AND m.alias = w.reached
    WHERE NOT list_contains(w.visited, m.canonical)
),
ends AS (SELECT w.* FROM walks w ANTI JOIN moves m ON m.league = w.league AND m.alias = w.reached)
SELECT league, alias, reached AS final_name, (len(visited) - 1)::INTEGER AS hops, reached IS NULL AS endless
FROM team_aliases
LEFT JOIN ends USING (league, alias)
