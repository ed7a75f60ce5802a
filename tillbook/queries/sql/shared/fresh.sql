-- Empty tables after the loads in batch.
$winners,
customers AS (FROM new_customers),
products AS (FROM new_products),
sales AS (FROM new_sales),
sale_items AS (FROM new_sale_items)
