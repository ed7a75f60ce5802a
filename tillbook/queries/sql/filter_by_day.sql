WITH $flat
SELECT * EXCLUDE (arrived_at, percent_num) FROM typed WHERE sale_date = DATE '2025-06-16'
