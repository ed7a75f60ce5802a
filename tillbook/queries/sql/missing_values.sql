WITH $flat,
written AS (
    FROM (SELECT count(COLUMNS(*)) FROM sales_extract)
    UNPIVOT (n_written FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, n_rows - non_null AS n_missing, n_written - non_null AS n_markers,
       100 * n_missing / n_rows AS pct,
       (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS place
FROM column_counts JOIN written USING (column_name) WHERE n_missing > 0
