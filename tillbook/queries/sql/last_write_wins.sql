WITH $flat,
$daily_writes
SELECT table_name, load_day, key_id, count(*) AS n_writes, max(first_line_no) AS winner_line_no,
       max(last_line_no) AS last_line_no
FROM daily_writes WHERE load_day IS NOT NULL AND key_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
