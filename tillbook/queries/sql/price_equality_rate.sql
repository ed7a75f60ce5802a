SELECT count(*) AS n_rows, count(*) FILTER (original_price = catalog_price) AS n_equal,
       100 * n_equal / nullif(n_rows, 0) AS pct, round_even(pct, 0)::INT || ' %' AS label
FROM sales_extract
