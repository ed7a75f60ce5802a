WITH RECURSIVE $counting_changes,
walks(table_name, old_id, reached, visited) AS (
    SELECT table_name, old_id, new_id, [old_id] FROM counting
    UNION ALL
    SELECT w.table_name, w.old_id, c.new_id, list_append(visited, reached)
    FROM walks w JOIN counting c ON c.table_name = w.table_name AND c.old_id = reached
    WHERE reached NOT IN visited
)
SELECT table_name, old_id, reached IN visited AS circular, if(circular, NULL, reached) AS final_id,
       if(circular, NULL, len(visited)) AS hops
FROM walks
QUALIFY row_number() OVER (PARTITION BY table_name, old_id ORDER BY len(visited) DESC) = 1
