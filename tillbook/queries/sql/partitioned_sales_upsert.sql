WITH $flat,
batch AS (
    SELECT *, 1 AS load_no FROM typed
    WHERE sale_date = DATE '2025-06-16' AND line_no NOT IN (
        SELECT line_no FROM faults
        WHERE column_name IN ('sale_id', 'sale_date', 'customer_id', 'channel', 'channel_campaigns'))
),
$merged
SELECT sales.*, nullif(s.sale_date, sales.sale_date) AS moved_from
FROM sales LEFT JOIN stored_sales s USING (sale_id)
