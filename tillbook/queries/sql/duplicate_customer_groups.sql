WITH RECURSIVE $flat,
held AS (
    SELECT DISTINCT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM flat WHERE customer_id IS NOT NULL
),
personal AS (FROM held WHERE address <> '' QUALIFY count(*) OVER (PARTITION BY address) <= 20),
links AS (SELECT a.customer_id AS a, b.customer_id AS b FROM personal a JOIN personal b USING (address)),
reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM held
    UNION
    SELECT customer_id, b FROM reach JOIN links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
