-- One row per write of each day's load: a version, or a line. Needs flat.
daily_writes(table_name, load_day, key_id, first_line_no, last_line_no) AS (
    SELECT 'customers', sale_date, customer_id, min(line_no), max(line_no) FROM typed
    GROUP BY sale_date, customer_id, first_name, last_name, email, gender, age_range, country, signup_date
    UNION ALL
    SELECT 'products', sale_date, product_id, min(line_no), max(line_no) FROM typed
    GROUP BY sale_date, product_id, product_name, category, brand, color, size, catalog_price, cost_price
    UNION ALL
    SELECT 'sales', sale_date, sale_id, min(line_no), max(line_no) FROM typed
    GROUP BY sale_date, sale_id, customer_id, channel, channel_campaigns
    UNION ALL
    SELECT 'sale_items', sale_date, item_id, line_no, line_no FROM typed
)
