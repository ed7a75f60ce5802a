SELECT customer_id, country, max(sale_date) AS last_sale, count(*) AS n_sales,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS spend,
       (1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_sales) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM stored_customers JOIN stored_sales USING (customer_id)
GROUP BY customer_id, country
