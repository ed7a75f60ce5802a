WITH $flat,
batch AS (
    SELECT *, 1 AS load_no FROM typed
    WHERE line_no NOT IN (
        SELECT line_no FROM faults WHERE column_name IN (
            'customer_id', 'first_name', 'last_name', 'email', 'gender', 'age_range', 'country',
            'signup_date'))
),
$merged
SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM stored_customers) THEN 'inserted'
               WHEN customer_id NOT IN (SELECT customer_id FROM batch) THEN 'kept'
               WHEN customer_id IN (SELECT customer_id FROM (FROM customers EXCEPT FROM stored_customers))
                   THEN 'changed'
               ELSE 'unchanged' END AS action
FROM customers
