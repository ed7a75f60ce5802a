WITH deleted AS (SELECT sale_id FROM stored_sales SEMI JOIN delete_requests USING (sale_id))
SELECT 'sales' AS table_name, sale_id AS key_id, sale_id, total_amount AS amount
FROM stored_sales ANTI JOIN deleted USING (sale_id)
UNION ALL
SELECT 'sale_items', item_id, sale_id, item_total
FROM stored_sale_items ANTI JOIN deleted USING (sale_id)
