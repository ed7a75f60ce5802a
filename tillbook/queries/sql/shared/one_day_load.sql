-- The stored tables after loading 2025-06-16, the keys that this alters, and the tables' sizes.
$flat,
$refused_days,
batch AS (FROM loadable WHERE sale_date = DATE '2025-06-16'),
$merged,
$stored_keys,
altered AS (
    SELECT table_name, key_id, if(s.key_id IS NULL, 'inserted', 'changed') AS action
    FROM (
        SELECT 'customers', customer_id FROM (FROM customers EXCEPT FROM stored_customers)
        UNION ALL SELECT 'products', product_id FROM (FROM products EXCEPT FROM stored_products)
        UNION ALL SELECT 'sales', sale_id FROM (FROM sales EXCEPT FROM stored_sales)
        UNION ALL SELECT 'sale_items', item_id FROM (FROM sale_items EXCEPT FROM stored_sale_items)
    ) AS a(table_name, key_id)
    LEFT JOIN stored_keys s USING (table_name, key_id)
),
growth AS (
    SELECT table_name,
           (SELECT count(*) FROM stored_keys s WHERE s.table_name = t.table_name) AS rows_before,
           count(*) FILTER (action = 'inserted') AS n_inserted,
           count(*) FILTER (action = 'changed') AS n_changed
    FROM (VALUES ('customers'), ('products'), ('sales'), ('sale_items')) AS t(table_name)
    LEFT JOIN altered USING (table_name)
    GROUP BY table_name
)
