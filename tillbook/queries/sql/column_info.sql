WITH $flat
SELECT column_name, place AS column_position, if(kind = 'date', 'string', kind) AS column_type, non_null
FROM column_counts
