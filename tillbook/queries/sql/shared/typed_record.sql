v['item_id']::BIGINT AS item_id, v['sale_id']::BIGINT AS sale_id,
v['product_id']::BIGINT AS product_id, v['quantity']::INT AS quantity,
v['unit_price']::DECIMAL(10, 2) AS unit_price, v['original_price']::DECIMAL(10, 2) AS original_price,
v['discount_applied']::DECIMAL(10, 2) AS discount_applied, v['discount_percent'] AS discount_percent,
v['item_total']::DECIMAL(10, 2) AS item_total, v['sale_date']::DATE AS sale_date,
v['customer_id']::BIGINT AS customer_id, v['channel'] AS channel,
v['channel_campaigns'] AS channel_campaigns, v['first_name'] AS first_name,
v['last_name'] AS last_name, v['email'] AS email, v['gender'] AS gender, v['age_range'] AS age_range,
v['country'] AS country, v['signup_date']::DATE AS signup_date, v['product_name'] AS product_name,
v['category'] AS category, v['brand'] AS brand, v['color'] AS color, v['size'] AS size,
v['catalog_price']::DECIMAL(10, 2) AS catalog_price, v['cost_price']::DECIMAL(10, 2) AS cost_price
