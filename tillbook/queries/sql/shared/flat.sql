$source_fields,
-- The extract with markers as null.
unmarked AS (
    SELECT line_no, arrived_at, item_id, sale_id, customer_id, product_id, catalog_price, cost_price,
           quantity, unit_price, original_price, discount_applied, discounted, item_total,
           CASE WHEN COLUMNS('_(date|name|range|percent|note)$|^(channel.*|email|gender|country|category|brand|color|size)$') NOT IN $markers
                THEN COLUMNS('_(date|name|range|percent|note)$|^(channel.*|email|gender|country|category|brand|color|size)$') END
    FROM sales_extract
),
-- The same with its day, signup day and percent read from the text.
flat AS (
    SELECT *,
           CASE WHEN regexp_full_match(sale_date, $date_text)
                THEN try_cast(sale_date[:10] AS DATE) END AS day,
           CASE WHEN regexp_full_match(signup_date, $date_text)
                THEN try_cast(signup_date[:10] AS DATE) END AS signup_day,
           CASE WHEN regexp_full_match(replace(discount_percent, '%', ''), $number_text)
                THEN trim(replace(discount_percent, '%', ''))::DOUBLE END AS percent_num
    FROM unmarked
),
-- One row per extract row and field.
cells AS (
    SELECT line_no::BIGINT AS line_no, column_name, value
    FROM (SELECT COLUMNS(* EXCLUDE (arrived_at))::VARCHAR FROM unmarked)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
),
column_counts AS (
    SELECT place, column_name, kind, count(line_no) AS n_rows, count(value) AS non_null,
           count(DISTINCT value) AS n_distinct
    FROM source_fields LEFT JOIN cells USING (column_name)
    GROUP BY ALL
),
faults AS (
    SELECT line_no, column_name, if(value IS NULL, 'missing', 'too_long') AS rule_name
    FROM cells JOIN source_fields USING (column_name)
    WHERE (required AND value IS NULL) OR length(value) > max_length
    UNION ALL
    SELECT line_no, 'sale_date', 'unreadable' FROM flat WHERE sale_date IS NOT NULL AND day IS NULL
    UNION ALL
    SELECT line_no, 'signup_date', 'unreadable' FROM flat
    WHERE signup_date IS NOT NULL AND signup_day IS NULL
),
typed AS (
    SELECT * EXCLUDE (day, signup_day) REPLACE (day AS sale_date, signup_day AS signup_date) FROM flat
),
good AS (SELECT * FROM typed ANTI JOIN faults USING (line_no))
