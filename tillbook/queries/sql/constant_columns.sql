WITH $flat
SELECT column_name FROM column_counts WHERE n_distinct = 1
