WITH $file_columns,
sizes AS (
    SELECT h.file_name, count(line_no) AS n_rows
    FROM headers h LEFT JOIN records r ON r.file_name = h.file_name AND len(fields) <= len(r.names)
    GROUP BY ALL
)
SELECT file_name, column_position, column_name, inferred_type, n_rows,
       n_rows - non_null AS n_missing, n_distinct,
       100 * n_missing / nullif(n_rows, 0) AS missing_pct,
       100 * n_distinct / nullif(n_rows, 0) AS distinct_pct,
       CASE WHEN distinct_pct > 90 THEN 'high' WHEN distinct_pct < 10 THEN 'low' END AS band,
       n_distinct = 1 AS is_constant
FROM file_columns JOIN sizes USING (file_name)
