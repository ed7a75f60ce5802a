WITH $flat,
batch AS (
    SELECT *, 1 AS load_no FROM typed
    WHERE line_no NOT IN (
        SELECT line_no FROM faults WHERE column_name IN (
            'product_id', 'product_name', 'category', 'brand', 'color', 'size', 'catalog_price',
            'cost_price'))
),
$merged
SELECT *, CASE WHEN product_id NOT IN (SELECT product_id FROM stored_products) THEN 'inserted'
               WHEN product_id NOT IN (SELECT product_id FROM batch) THEN 'kept'
               WHEN product_id IN (SELECT product_id FROM (FROM products EXCEPT FROM stored_products))
                   THEN 'changed'
               ELSE 'unchanged' END AS action
FROM products
