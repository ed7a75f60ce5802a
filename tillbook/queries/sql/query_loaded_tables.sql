WITH $flat,
$refused_days,
-- The first day is loaded again at the end, so it is the one that wins.
batch AS (
    SELECT * REPLACE (sale_date = DATE '2025-06-16' AS load_no)
    FROM loadable WHERE sale_date IN (DATE '2025-06-16', DATE '2025-06-17')
),
$merged
SELECT country, category, count(*) AS n_lines, count(DISTINCT sale_id) AS n_sales,
       count(DISTINCT customer_id) AS n_customers, sum(quantity)::BIGINT AS units,
       sum(item_total)::DECIMAL(20, 2) AS revenue
FROM ($joined)
GROUP BY ALL
