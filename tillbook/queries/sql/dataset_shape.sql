SELECT count(*) AS n_rows, 29 AS n_columns FROM sales_extract
