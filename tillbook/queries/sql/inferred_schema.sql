WITH $file_columns
SELECT * EXCLUDE (n_distinct) FROM file_columns
