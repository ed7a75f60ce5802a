SELECT sale_id, customer_id, count(item_id) AS n_lines, count(DISTINCT product_id) AS n_products,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(item_total), 0)::DECIMAL(20, 2) AS line_total
FROM stored_sales LEFT JOIN stored_sale_items USING (sale_id) GROUP BY ALL
