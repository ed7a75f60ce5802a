WITH $flat
SELECT min(line_no) AS first_line_no, customer_id, first_name, last_name, email, gender, age_range,
       country, signup_date, count(*) AS n_rows
FROM typed GROUP BY ALL
