WITH $records
SELECT line_no, file_name, v['item_id'] AS item_id, v['sale_id'] AS sale_id,
       v['sale_date'] AS sale_date, v['channel'] AS channel,
       v['channel_campaigns'] AS channel_campaigns, v['customer_id'] AS customer_id,
       v['first_name'] AS first_name, v['last_name'] AS last_name, v['email'] AS email,
       v['gender'] AS gender, v['age_range'] AS age_range, v['country'] AS country,
       v['signup_date'] AS signup_date, v['product_id'] AS product_id,
       v['product_name'] AS product_name, v['category'] AS category, v['brand'] AS brand,
       v['color'] AS color, v['size'] AS size, v['catalog_price'] AS catalog_price,
       v['cost_price'] AS cost_price, v['quantity'] AS quantity, v['unit_price'] AS unit_price,
       v['original_price'] AS original_price, v['discount_applied'] AS discount_applied,
       v['discount_percent'] AS discount_percent, v['discounted'] AS discounted,
       v['item_total'] AS item_total, v['order_note'] AS order_note
FROM (SELECT line_no, file_name, map(list(column_name), list(value)) AS v FROM record_cells GROUP BY ALL)
