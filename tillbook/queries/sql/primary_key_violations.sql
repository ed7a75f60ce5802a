WITH $flat,
candidates(table_name, key_id) AS (
    SELECT 'customers', customer_id FROM typed
    GROUP BY customer_id, first_name, last_name, email, gender, age_range, country, signup_date
    UNION ALL SELECT 'products', product_id FROM typed
    GROUP BY product_id, product_name, category, brand, color, size, catalog_price, cost_price
    UNION ALL SELECT 'sales', sale_id FROM typed
    GROUP BY sale_id, sale_date, customer_id, channel, channel_campaigns
    UNION ALL SELECT 'sale_items', item_id FROM typed
)
SELECT *, count(*) AS n FROM candidates GROUP BY table_name, key_id HAVING n > 1 OR key_id IS NULL
