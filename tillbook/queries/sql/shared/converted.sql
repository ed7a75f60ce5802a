-- The loaded cells, each with its value in the stored type (as text) and the rule that it breaks.
$records,
converted AS (
    SELECT *,
           CASE kind
               WHEN 'string' THEN true
               WHEN 'date' THEN regexp_full_match(value, $date_text)
                                AND try_cast(value[:10] AS DATE) IS NOT NULL
               WHEN 'decimal(10,2)' THEN regexp_full_match(value, $number_text)
               ELSE regexp_full_match(value, $number_text) AND NOT regexp_matches(value, '\.0*[1-9]')
           END AS readable,
           CASE WHEN readable THEN CASE kind
               WHEN 'string' THEN value
               WHEN 'date' THEN value[:10]
               WHEN 'int' THEN try_cast(try_cast(trim(value) AS DECIMAL(38, 0)) AS INT)::VARCHAR
               WHEN 'bigint' THEN try_cast(try_cast(trim(value) AS DECIMAL(38, 0)) AS BIGINT)::VARCHAR
               ELSE if(abs(round(try_cast(trim(value) AS DECIMAL(38, 20)), 2)) < 100000000,
                       round(try_cast(trim(value) AS DECIMAL(38, 20)), 2)::VARCHAR, NULL)
           END END AS stored,
           CASE WHEN value IS NULL THEN NULL
                WHEN length(value) > max_length THEN 'too_long'
                WHEN NOT readable THEN 'unreadable'
                WHEN stored IS NULL THEN 'overflow' END AS rule_name
    FROM record_cells
    WHERE loaded
)
