SELECT product_id, product_name, category, sum(quantity)::BIGINT AS units,
       sum(item_total)::DECIMAL(20, 2) AS revenue,
       (revenue - units::DECIMAL(20, 0) * cost_price)::DECIMAL(38, 2) AS margin,
       (row_number() OVER (PARTITION BY category ORDER BY margin DESC, product_id))::INT AS place
FROM stored_products JOIN stored_sale_items USING (product_id)
WHERE cost_price IS NOT NULL
GROUP BY product_id, product_name, category, cost_price
QUALIFY place <= 10
