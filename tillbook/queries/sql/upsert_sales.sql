WITH $flat,
batch AS (
    SELECT *, sale_date AS load_no FROM typed
    WHERE line_no NOT IN (
        SELECT line_no FROM faults WHERE column_name IN (
            'sale_id', 'sale_date', 'customer_id', 'channel', 'channel_campaigns'))
),
$merged
SELECT *, CASE WHEN sale_id NOT IN (SELECT sale_id FROM stored_sales) THEN 'inserted'
               WHEN sale_id NOT IN (SELECT sale_id FROM batch) THEN 'kept'
               WHEN sale_id IN (SELECT sale_id FROM (FROM sales EXCEPT FROM stored_sales))
                   THEN 'changed'
               ELSE 'unchanged' END AS action
FROM sales
