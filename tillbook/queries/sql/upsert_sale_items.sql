WITH $flat,
batch AS (
    SELECT *, 1 AS load_no FROM typed
    WHERE line_no NOT IN (
        SELECT line_no FROM faults WHERE column_name IN (
            'item_id', 'sale_id', 'product_id', 'quantity', 'unit_price', 'original_price',
            'discount_applied', 'discount_percent', 'item_total'))
),
$merged
SELECT *, CASE WHEN item_id NOT IN (SELECT item_id FROM stored_sale_items) THEN 'inserted'
               WHEN item_id NOT IN (SELECT item_id FROM batch) THEN 'kept'
               WHEN item_id IN (SELECT item_id FROM (FROM sale_items EXCEPT FROM stored_sale_items))
                   THEN 'changed'
               ELSE 'unchanged' END AS action
FROM sale_items
