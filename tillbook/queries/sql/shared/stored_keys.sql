stored_keys(table_name, key_id) AS (
    SELECT 'customers', customer_id FROM stored_customers
    UNION ALL SELECT 'products', product_id FROM stored_products
    UNION ALL SELECT 'sales', sale_id FROM stored_sales
    UNION ALL SELECT 'sale_items', item_id FROM stored_sale_items
)
