WITH members AS (SELECT DISTINCT sale_id, product_id FROM stored_sale_items),
total AS (SELECT count(DISTINCT sale_id) AS n, greatest(3, n / 10000) AS needed FROM members),
pairs AS (
    SELECT sale_id, [a.product_id, b.product_id] AS ids
    FROM members a JOIN members b USING (sale_id), total WHERE b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY ids) >= needed
),
triples AS (
    SELECT sale_id, list_append(pairs.ids, product_id) AS ids
    FROM pairs JOIN members USING (sale_id), total WHERE product_id > pairs.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY pairs.ids, product_id) >= needed
),
quadruples AS (
    SELECT sale_id, list_append(triples.ids, product_id) AS ids
    FROM triples JOIN members USING (sale_id), total WHERE product_id > triples.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY triples.ids, product_id) >= needed
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS n_products, count(*) AS n_baskets,
       count(*) / n AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples), total
GROUP BY ids, n
