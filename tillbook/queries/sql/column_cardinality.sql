WITH $flat
SELECT column_name, n_distinct, 100 * n_distinct / nullif(n_rows, 0) AS pct,
       CASE WHEN pct > 90 THEN 'high' WHEN pct < 10 THEN 'low' END AS band,
       (row_number() OVER (ORDER BY n_distinct DESC, column_name))::INT AS place
FROM column_counts
