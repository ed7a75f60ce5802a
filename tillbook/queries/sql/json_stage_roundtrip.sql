WITH $flat
SELECT * EXCLUDE (arrived_at, day, signup_day, percent_num) REPLACE (day AS sale_date)
FROM flat WHERE day = DATE '2025-06-16'
