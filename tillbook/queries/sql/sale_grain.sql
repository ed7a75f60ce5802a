WITH groups(candidate, complete, n) AS (
    SELECT 'sale_id', sale_id IS NOT NULL, count(*) FROM sales_extract GROUP BY sale_id
    UNION ALL SELECT 'item_id', item_id IS NOT NULL, count(*) FROM sales_extract GROUP BY item_id
    UNION ALL SELECT 'sale_id,product_id', sale_id IS NOT NULL AND product_id IS NOT NULL, count(*)
    FROM sales_extract GROUP BY sale_id, product_id
)
SELECT candidate, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS n_null_rows,
       count(*) FILTER (complete) AS n_keys, coalesce(max(n) FILTER (complete), 0) AS max_rows_per_key,
       n_keys = n_rows AS is_unique
FROM (VALUES ('sale_id'), ('item_id'), ('sale_id,product_id')) AS candidates(candidate)
LEFT JOIN groups USING (candidate)
GROUP BY candidate
