WITH $flat,
dated AS (
    SELECT sale_id, day, item_total, max(day) OVER (PARTITION BY sale_id) AS last_day
    FROM flat WHERE sale_id IS NOT NULL AND day IS NOT NULL
)
SELECT sale_id, count(DISTINCT day) AS n_days, min(day) AS first_day, last_day,
       coalesce(sum(item_total), 0)::DECIMAL(20, 2) AS full_total,
       coalesce(sum(item_total) FILTER (day = last_day), 0)::DECIMAL(20, 2) AS kept_total,
       (full_total - kept_total)::DECIMAL(20, 2) AS lost_amount
FROM dated GROUP BY sale_id, last_day HAVING n_days > 1
