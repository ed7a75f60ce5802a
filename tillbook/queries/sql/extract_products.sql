WITH $flat
SELECT min(line_no) AS first_line_no, product_id, product_name, category, brand, color, size,
       catalog_price, cost_price, count(*) AS n_rows, min(sale_date) AS first_day,
       max(sale_date) AS last_day
FROM typed GROUP BY ALL
