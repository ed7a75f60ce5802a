WITH $flat,
$refused_days,
$daily_writes,
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS load_day,
           count(*) AS rows_read, bool_or(sale_date IS NOT NULL AND day IS NULL) AS unreadable
    FROM flat
)
SELECT load_day, rows_read, count(*) FILTER (table_name = 'sale_items') AS rows_kept,
       count(*) FILTER (table_name = 'sale_items' AND is_bad) AS bad_rows,
       count(*) FILTER (table_name = 'customers') AS n_customers,
       count(*) FILTER (table_name = 'products') AS n_products,
       count(*) FILTER (table_name = 'sales') AS n_sales,
       CASE WHEN unreadable OR count(refused_days.day) > 0 THEN 'failed'
            WHEN count(table_name) = 0 THEN 'no_data' ELSE 'success' END AS status
FROM calendar
LEFT JOIN daily_writes USING (load_day)
LEFT JOIN refused_days ON refused_days.day = load_day
LEFT JOIN (SELECT DISTINCT line_no, true AS is_bad FROM faults) ON line_no = first_line_no
GROUP BY load_day, rows_read, unreadable
