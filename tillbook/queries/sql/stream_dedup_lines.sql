WITH $flat
SELECT DISTINCT * EXCLUDE (line_no, arrived_at) FROM unmarked
