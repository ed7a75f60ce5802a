WITH $flat,
$refused_days,
due AS (
    SELECT DISTINCT day FROM flat
    WHERE NOT EXISTS (
        FROM load_runs
        WHERE load_day = day AND status IN ('success', 'no_data') AND started_at >= arrived_at)
),
batch AS (FROM loadable SEMI JOIN due ON sale_date = day),
$merged
SELECT s.*, email, country, count(item_id) AS n_lines,
       coalesce(sum(item_total), 0)::DECIMAL(20, 2) AS line_total
FROM sales s LEFT JOIN customers USING (customer_id) LEFT JOIN sale_items USING (sale_id)
GROUP BY ALL
