WITH asked AS (
    SELECT request_id, customer_id IN (SELECT customer_id FROM stored_customers) AS found,
           customer_id IN (SELECT customer_id FROM stored_sales) AS in_use
    FROM (SELECT DISTINCT request_id, customer_id FROM delete_requests WHERE customer_id IS NOT NULL)
    UNION ALL
    SELECT request_id, product_id IN (SELECT product_id FROM stored_products),
           product_id IN (SELECT product_id FROM stored_sale_items)
    FROM (SELECT DISTINCT request_id, product_id FROM delete_requests WHERE product_id IS NOT NULL)
)
SELECT request_id, count(*) AS n_keys, count(*) FILTER (found) AS n_found,
       count(*) FILTER (found AND in_use) AS n_blocked,
       if(n_blocked > 0, 'refused', 'applied') AS status, if(n_blocked > 0, 0, n_found) AS n_deleted
FROM asked GROUP BY request_id
