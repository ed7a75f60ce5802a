WITH $flat,
last_good AS (
    FROM load_runs WHERE status IN ('success', 'no_data')
    QUALIFY row_number() OVER (PARTITION BY load_day ORDER BY started_at DESC, run_id DESC) = 1
),
assessed AS (
    SELECT day, run_id, item_total, run_id IS NULL OR arrived_at > started_at AS unseen,
           CASE WHEN day NOT IN (SELECT r.load_day FROM load_runs r) THEN 'never_run'
                WHEN run_id IS NULL THEN 'never_succeeded' ELSE 'late_rows' END AS reason
    FROM flat LEFT JOIN last_good ON load_day = day WHERE day IS NOT NULL
)
SELECT day AS load_day, reason, run_id AS last_run_id, count(*) AS n_rows,
       count(*) FILTER (unseen) AS n_unseen,
       coalesce(sum(item_total) FILTER (unseen), 0)::DECIMAL(20, 2) AS unseen_amount
FROM assessed GROUP BY ALL HAVING n_unseen > 0
