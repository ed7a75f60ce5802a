WITH $flat,
daily AS (
    SELECT customer_id, sale_date,
           struct_pack(first_name, last_name, email, gender, age_range, country, signup_date) AS state
    FROM typed
    WHERE sale_date IS NOT NULL AND line_no NOT IN (
        SELECT line_no FROM faults WHERE column_name IN (
            'customer_id', 'first_name', 'last_name', 'email', 'gender', 'age_range', 'country', 'signup_date'))
    GROUP BY customer_id, sale_date, state
    QUALIFY row_number() OVER (PARTITION BY customer_id, sale_date ORDER BY min(line_no) DESC) = 1
),
starts AS (
    FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY sale_date)
)
SELECT customer_id, (row_number() OVER periods)::INT AS period_no, sale_date AS valid_from,
       lead(sale_date) OVER periods AS valid_to, state.*
FROM starts
WINDOW periods AS (PARTITION BY customer_id ORDER BY sale_date)
