WITH $flat
SELECT line_no, day AS sale_day, day::VARCHAR AS sale_iso, replace(day::VARCHAR, '-', '') AS day_key,
       CASE WHEN sale_date IS NULL THEN 'missing' WHEN day IS NULL THEN 'unreadable'
            ELSE 'ok' END AS sale_status,
       signup_day,
       CASE WHEN signup_date IS NULL THEN 'missing' WHEN signup_day IS NULL THEN 'unreadable'
            ELSE 'ok' END AS signup_status
FROM flat
