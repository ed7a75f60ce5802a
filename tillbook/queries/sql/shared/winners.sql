-- The row that each key ends up with after the loads in batch, which load_no orders.
new_customers AS (
    SELECT customer_id, first_name, last_name, email, gender, age_range, country, signup_date
    FROM batch
    GROUP BY load_no, customer_id, first_name, last_name, email, gender, age_range, country, signup_date
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_no DESC, min(line_no) DESC) = 1
),
new_products AS (
    SELECT product_id, product_name, category, brand, color, size, catalog_price, cost_price
    FROM batch
    GROUP BY load_no, product_id, product_name, category, brand, color, size, catalog_price, cost_price
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_no DESC, min(line_no) DESC) = 1
),
new_sales AS (
    SELECT sale_id, sale_date, customer_id, channel, channel_campaigns,
           try_cast(coalesce(sum(sum(item_total)) OVER (PARTITION BY sale_id, load_no), 0)
                    AS DECIMAL(10, 2)) AS total_amount
    FROM batch
    GROUP BY load_no, sale_id, sale_date, customer_id, channel, channel_campaigns
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY load_no DESC, min(line_no) DESC) = 1
),
new_sale_items AS (
    SELECT item_id, sale_id, product_id, quantity, unit_price, original_price, discount_applied,
           discount_percent, item_total
    FROM batch
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY load_no DESC, line_no DESC) = 1
)
