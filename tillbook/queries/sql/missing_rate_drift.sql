WITH $flat,
daily AS (
    SELECT day AS sale_day, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing
    FROM cells JOIN flat USING (line_no) WHERE day IS NOT NULL GROUP BY ALL
)
SELECT d.*, 100 * d.n_missing / d.n_rows AS pct, 100 * sum(b.n_missing) / sum(b.n_rows) AS baseline_pct,
       (10 * (d.n_missing * sum(b.n_rows) - d.n_rows * sum(b.n_missing))
        > d.n_rows * sum(b.n_rows)) IS TRUE AS alert
FROM daily d
LEFT JOIN daily b ON b.column_name = d.column_name AND d.sale_day - b.sale_day BETWEEN 1 AND 7
GROUP BY d.sale_day, d.column_name, d.n_rows, d.n_missing
