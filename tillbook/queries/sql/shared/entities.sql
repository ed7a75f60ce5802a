entities(entity, n_rows, n_keys, n_columns) AS (
    SELECT 'customers', count(*), count(DISTINCT customer_id), 8 FROM sales_extract
    UNION ALL SELECT 'products', count(*), count(DISTINCT product_id), 8 FROM sales_extract
    UNION ALL SELECT 'sales', count(*), count(DISTINCT sale_id), 6 FROM sales_extract
    UNION ALL SELECT 'sale_items', count(*), count(DISTINCT item_id), 9 FROM sales_extract
)
