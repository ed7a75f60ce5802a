WITH members AS (SELECT DISTINCT sale_id, product_id FROM stored_sale_items),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT sale_id) FROM members) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 3
