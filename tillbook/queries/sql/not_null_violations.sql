WITH $flat,
gaps AS (SELECT column_name, line_no, day FROM cells JOIN flat USING (line_no) WHERE value IS NULL)
SELECT table_name, column_name, count(line_no) AS n, count(DISTINCT day) AS n_days
FROM (VALUES ('sales', 'sale_date'), ('sales', 'customer_id'), ('sale_items', 'sale_id'),
             ('sale_items', 'product_id'), ('sale_items', 'quantity'), ('sale_items', 'unit_price'),
             ('sale_items', 'item_total')) AS required(table_name, column_name)
LEFT JOIN gaps USING (column_name)
GROUP BY ALL
