WITH $flat,
counted AS (
    SELECT 127 - left_out AS members, count(*) AS n_distinct
    FROM (
        SELECT grouping(channel, customer_id, item_id, product_id, sale_date, sale_id, unit_price) AS left_out
        FROM typed
        GROUP BY CUBE (channel, customer_id, item_id, product_id, sale_date, sale_id, unit_price))
    WHERE left_out < 127
    GROUP BY ALL
),
qualifying AS (FROM counted, (SELECT count(*) AS n_rows FROM typed) WHERE 10 * n_distinct > 9 * n_rows)
SELECT array_to_string(list_filter(
           ['channel', 'customer_id', 'item_id', 'product_id', 'sale_date', 'sale_id', 'unit_price'],
           lambda name, place: (members >> (7 - place)) & 1 = 1), ',') AS key_columns,
       bit_count(members)::INT AS n_columns, n_distinct, 100 * n_distinct / n_rows AS pct
FROM qualifying q
WHERE NOT EXISTS (FROM qualifying p WHERE p.members <> q.members AND p.members & q.members = p.members)
