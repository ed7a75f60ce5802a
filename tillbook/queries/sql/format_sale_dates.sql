SELECT sale_id, sale_date, sale_date::VARCHAR AS sale_iso,
       replace(sale_date::VARCHAR, '-', '') AS day_key
FROM stored_sales
