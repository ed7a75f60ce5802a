WITH $flat
SELECT line_no, item_id, day AS sale_day, count(*)::INT AS n_faults,
       string_agg(column_name || ':' || rule_name, ',' ORDER BY column_name || ':' || rule_name) AS faults
FROM flat JOIN faults USING (line_no)
GROUP BY ALL
