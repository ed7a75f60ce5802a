WITH customers AS (FROM stored_customers), products AS (FROM stored_products),
     sales AS (FROM stored_sales), sale_items AS (FROM stored_sale_items)
$joined
