SELECT 'sales.customer_id' AS edge, customer_id AS key_id, count(*) AS n, min(sale_id) AS first_child_id
FROM stored_sales ANTI JOIN stored_customers USING (customer_id) GROUP BY customer_id
UNION ALL
SELECT 'sale_items.sale_id', sale_id, count(*), min(item_id)
FROM stored_sale_items ANTI JOIN stored_sales USING (sale_id) GROUP BY sale_id
UNION ALL
SELECT 'sale_items.product_id', product_id, count(*), min(item_id)
FROM stored_sale_items ANTI JOIN stored_products USING (product_id) GROUP BY product_id
