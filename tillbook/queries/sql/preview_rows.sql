WITH $flat
SELECT * EXCLUDE (arrived_at) FROM unmarked ORDER BY line_no LIMIT 5
