WITH $flat,
seen AS (
    SELECT customer_id, column_name, value, line_no, first(value) OVER by_line AS first_seen,
           first(line_no) OVER by_line AS first_line_no
    FROM cells JOIN flat USING (line_no)
    WHERE column_name IN ('email', 'country') AND value IS NOT NULL AND customer_id IS NOT NULL
    WINDOW by_line AS (PARTITION BY customer_id, column_name ORDER BY line_no)
)
SELECT customer_id, column_name, first_seen, first_line_no, arg_min(value, line_no) AS conflicting,
       min(line_no) AS conflict_line_no
FROM seen WHERE value <> first_seen GROUP BY ALL
