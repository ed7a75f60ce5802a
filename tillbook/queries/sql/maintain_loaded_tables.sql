WITH $one_day_load,
$counting_changes,
deleted_sales AS (SELECT sale_id FROM sales SEMI JOIN delete_requests USING (sale_id)),
after_cascade(table_name, old_key, customer_id, product_id, sale_id, amount) AS (
    SELECT 'customers', customer_id, customer_id, NULL, NULL, NULL FROM customers
    UNION ALL SELECT 'products', product_id, NULL, product_id, NULL, NULL FROM products
    UNION ALL SELECT 'sales', sale_id, customer_id, NULL, sale_id, total_amount
              FROM sales ANTI JOIN deleted_sales USING (sale_id)
    UNION ALL SELECT 'sale_items', item_id, NULL, product_id, sale_id, item_total
              FROM sale_items ANTI JOIN deleted_sales USING (sale_id)
),
in_use(table_name, old_key) AS (
    SELECT 'customers', customer_id FROM after_cascade WHERE table_name = 'sales'
    UNION SELECT 'products', product_id FROM after_cascade WHERE table_name = 'sale_items'
),
asked AS (
    FROM (SELECT request_id, 'customers' AS table_name, customer_id AS old_key FROM delete_requests
          UNION SELECT request_id, 'products', product_id FROM delete_requests)
    SEMI JOIN after_cascade USING (table_name, old_key)
),
granted AS (
    FROM asked ANTI JOIN (FROM asked SEMI JOIN in_use USING (table_name, old_key)) USING (request_id)
),
remaining AS (FROM after_cascade ANTI JOIN granted USING (table_name, old_key)),
applied AS (
    FROM (FROM counting QUALIFY count(*) OVER (PARTITION BY table_name, new_id) = 1) c
    WHERE EXISTS (FROM remaining k WHERE k.table_name = c.table_name AND old_key = old_id)
      AND NOT EXISTS (FROM remaining k WHERE k.table_name = c.table_name AND old_key = new_id)
)
SELECT r.table_name, old_key, coalesce(c.new_id, customer_id) AS customer_id,
       coalesce(p.new_id, product_id) AS product_id, coalesce(s.new_id, sale_id) AS sale_id, amount
FROM remaining r
LEFT JOIN applied c ON c.table_name = 'customers' AND c.old_id = customer_id
LEFT JOIN applied p ON p.table_name = 'products' AND p.old_id = product_id
LEFT JOIN applied s ON s.table_name = 'sales' AND s.old_id = sale_id
