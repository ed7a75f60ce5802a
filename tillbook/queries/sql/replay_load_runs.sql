WITH $flat
SELECT customer_id, first_name, last_name, email, gender, age_range, country, signup_date,
       run_id AS last_run_id, count(DISTINCT run_id) OVER (PARTITION BY customer_id) AS n_runs
FROM good JOIN load_runs ON load_day = sale_date AND arrived_at <= started_at AND status = 'success'
GROUP BY customer_id, first_name, last_name, email, gender, age_range, country, signup_date,
         run_id, started_at
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY started_at DESC, run_id DESC, min(line_no) DESC) = 1
