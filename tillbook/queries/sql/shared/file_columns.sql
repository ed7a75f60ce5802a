-- Each header field of each delivered file, with its inferred type and counts.
$records,
places AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_position, unnest(names) AS column_name
    FROM headers
),
filled AS (
    FROM (SELECT file_name, generate_subscripts(fields, 1)::INT AS column_position, unnest(fields) AS value
          FROM records WHERE len(fields) <= len(names))
    WHERE value NOT IN $markers
),
file_columns AS (
    SELECT file_name, column_position, column_name,
           CASE WHEN count(value) = 0 THEN 'empty'
                WHEN NOT bool_and(regexp_full_match(value, $number_text)) THEN 'text'
                WHEN bool_and(value NOT LIKE '%.%' AND try_cast(trim(value) AS BIGINT) IS NOT NULL)
                    THEN 'integer'
                ELSE 'float' END AS inferred_type,
           count(value) AS non_null, count(DISTINCT value) AS n_distinct
    FROM places LEFT JOIN filled USING (file_name, column_position)
    GROUP BY ALL
)
