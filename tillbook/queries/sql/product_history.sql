WITH $flat,
daily AS (
    SELECT product_id, sale_date,
           struct_pack(product_name, category, brand, color, size, catalog_price, cost_price) AS state
    FROM typed
    WHERE sale_date IS NOT NULL AND line_no NOT IN (
        SELECT line_no FROM faults WHERE column_name IN (
            'product_id', 'product_name', 'category', 'brand', 'color', 'size', 'catalog_price', 'cost_price'))
    GROUP BY product_id, sale_date, state
    QUALIFY row_number() OVER (PARTITION BY product_id, sale_date ORDER BY min(line_no) DESC) = 1
),
starts AS (
    FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY sale_date)
)
SELECT product_id, (row_number() OVER periods)::INT AS period_no, sale_date AS valid_from,
       lead(sale_date) OVER periods AS valid_to, state.*
FROM starts
WINDOW periods AS (PARTITION BY product_id ORDER BY sale_date)
