WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM stored_customers WHERE signup_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS n_buyers,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue, n_buyers / cohort_size AS retention
FROM members JOIN stored_sales USING (customer_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
