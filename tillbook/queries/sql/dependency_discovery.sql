WITH $flat,
pairs AS (
    SELECT determinant, column_name AS dependent
    FROM unnest(['item_id', 'sale_id', 'customer_id', 'product_id', 'channel_campaigns']) AS d(determinant),
         source_fields
    WHERE determinant <> column_name
),
groups AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, count(DISTINCT b.value) AS n_values
    FROM cells a JOIN cells b USING (line_no)
    WHERE a.value IS NOT NULL AND a.column_name IN (SELECT determinant FROM pairs)
    GROUP BY a.column_name, b.column_name, a.value
)
SELECT determinant, dependent, count(n_values) AS n_groups, count(*) FILTER (n_values > 1) AS n_violating,
       n_violating = 0 AS holds, 1 - n_violating / nullif(n_groups, 0) AS strength
FROM pairs LEFT JOIN groups USING (determinant, dependent)
GROUP BY determinant, dependent
