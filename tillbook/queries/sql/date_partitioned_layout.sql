SELECT sale_date, count(*) AS n_sales, count(DISTINCT customer_id) AS n_customers,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_amount
FROM stored_sales GROUP BY ALL
