WITH $flat
SELECT customer_id, count(DISTINCT email) AS n_emails, count(DISTINCT country) AS n_countries,
       count(DISTINCT age_range) AS n_age_ranges
FROM flat WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING n_emails > 1 OR n_countries > 1
