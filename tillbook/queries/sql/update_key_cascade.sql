WITH $counting_changes,
$stored_keys,
applied AS (
    FROM (FROM counting QUALIFY count(*) OVER (PARTITION BY table_name, new_id) = 1) c
    WHERE EXISTS (FROM stored_keys k WHERE k.table_name = c.table_name AND key_id = old_id)
      AND NOT EXISTS (FROM stored_keys k WHERE k.table_name = c.table_name AND key_id = new_id)
),
all_rows(table_name, old_key, customer_id, product_id, sale_id) AS (
    SELECT 'customers', customer_id, customer_id, NULL, NULL FROM stored_customers
    UNION ALL SELECT 'products', product_id, NULL, product_id, NULL FROM stored_products
    UNION ALL SELECT 'sales', sale_id, customer_id, NULL, sale_id FROM stored_sales
    UNION ALL SELECT 'sale_items', item_id, NULL, product_id, sale_id FROM stored_sale_items
)
SELECT r.table_name, old_key, coalesce(c.new_id, customer_id) AS customer_id,
       coalesce(p.new_id, product_id) AS product_id, coalesce(s.new_id, sale_id) AS sale_id
FROM all_rows r
LEFT JOIN applied c ON c.table_name = 'customers' AND c.old_id = customer_id
LEFT JOIN applied p ON p.table_name = 'products' AND p.old_id = product_id
LEFT JOIN applied s ON s.table_name = 'sales' AND s.old_id = sale_id
