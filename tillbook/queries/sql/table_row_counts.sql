SELECT 'customers' AS table_name, count(*) AS n FROM stored_customers
UNION ALL SELECT 'products', count(*) FROM stored_products
UNION ALL SELECT 'sales', count(*) FROM stored_sales
UNION ALL SELECT 'sale_items', count(*) FROM stored_sale_items
