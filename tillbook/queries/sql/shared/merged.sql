-- The stored tables after the loads in batch.
$winners,
customers AS (
    FROM new_customers UNION ALL FROM stored_customers ANTI JOIN new_customers USING (customer_id)
),
products AS (
    FROM new_products UNION ALL FROM stored_products ANTI JOIN new_products USING (product_id)
),
sales AS (FROM new_sales UNION ALL FROM stored_sales ANTI JOIN new_sales USING (sale_id)),
sale_items AS (
    FROM new_sale_items UNION ALL FROM stored_sale_items ANTI JOIN new_sale_items USING (item_id)
)
