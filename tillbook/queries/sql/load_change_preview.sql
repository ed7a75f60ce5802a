WITH $one_day_load,
pairs(table_name, key_id, old_row, new_row) AS (
    SELECT 'customers', customer_id, s::MAP(VARCHAR, VARCHAR), n::MAP(VARCHAR, VARCHAR)
    FROM stored_customers s JOIN new_customers n USING (customer_id)
    UNION ALL SELECT 'products', product_id, s::MAP(VARCHAR, VARCHAR), n::MAP(VARCHAR, VARCHAR)
    FROM stored_products s JOIN new_products n USING (product_id)
    UNION ALL SELECT 'sales', sale_id, s::MAP(VARCHAR, VARCHAR), n::MAP(VARCHAR, VARCHAR)
    FROM stored_sales s JOIN new_sales n USING (sale_id)
    UNION ALL SELECT 'sale_items', item_id, s::MAP(VARCHAR, VARCHAR), n::MAP(VARCHAR, VARCHAR)
    FROM stored_sale_items s JOIN new_sale_items n USING (item_id)
)
SELECT table_name, key_id, column_name, old_row[column_name] AS old_value,
       new_row[column_name] AS new_value,
       CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared'
            ELSE 'replaced' END AS kind
FROM (SELECT *, unnest(map_keys(old_row)) AS column_name FROM pairs)
WHERE old_value IS DISTINCT FROM new_value
