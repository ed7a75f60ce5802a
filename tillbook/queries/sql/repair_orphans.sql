WITH $flat,
batch AS (SELECT *, sale_date AS load_no FROM good),
$winners,
restored_sales AS (
    FROM new_sales SEMI JOIN stored_sale_items USING (sale_id) ANTI JOIN stored_sales USING (sale_id)
),
restored_products AS (
    FROM new_products SEMI JOIN stored_sale_items USING (product_id)
    ANTI JOIN stored_products USING (product_id)
),
all_sales AS (FROM stored_sales UNION ALL FROM restored_sales),
restored_customers AS (
    FROM new_customers SEMI JOIN all_sales USING (customer_id)
    ANTI JOIN stored_customers USING (customer_id)
),
lost_sales AS (
    FROM all_sales ANTI JOIN stored_customers USING (customer_id)
    ANTI JOIN restored_customers USING (customer_id)
),
versions(table_name, key_id, amount, sale_date, line_no) AS (
    SELECT 'customers', customer_id, NULL, sale_date, min(line_no)
    FROM good SEMI JOIN restored_customers USING (customer_id)
    GROUP BY sale_date, customer_id, first_name, last_name, email, gender, age_range, country, signup_date
    UNION ALL
    SELECT 'products', product_id, NULL, sale_date, min(line_no)
    FROM good SEMI JOIN restored_products USING (product_id)
    GROUP BY sale_date, product_id, product_name, category, brand, color, size, catalog_price, cost_price
    UNION ALL
    SELECT 'sales', sale_id, total_amount, sale_date, min(line_no)
    FROM good JOIN (SELECT sale_id, total_amount FROM restored_sales) USING (sale_id)
    GROUP BY sale_date, sale_id, customer_id, channel, channel_campaigns, total_amount
)
SELECT table_name, key_id, 'restored' AS action, arg_max(line_no, (sale_date, line_no)) AS line_no, amount
FROM versions GROUP BY ALL
UNION ALL
SELECT 'sales', sale_id, 'set_aside', NULL, total_amount FROM lost_sales
UNION ALL
SELECT 'sale_items', item_id, 'set_aside', NULL, item_total
FROM stored_sale_items
WHERE sale_id NOT IN (SELECT sale_id FROM all_sales EXCEPT SELECT sale_id FROM lost_sales)
   OR product_id NOT IN (SELECT product_id FROM stored_products
                         UNION SELECT product_id FROM restored_products)
