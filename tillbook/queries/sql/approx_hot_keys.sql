SELECT column_name, key_id, count(*) AS approx_rows
FROM (SELECT customer_id, product_id, sale_id FROM sales_extract)
UNPIVOT (key_id FOR column_name IN (customer_id, product_id, sale_id))
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM sales_extract)
