$source_fields,
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines
),
headers AS (SELECT file_name, fields AS names FROM split_lines WHERE is_header),
records AS (
    SELECT line_no, file_name, fields, names
    FROM split_lines JOIN headers USING (file_name)
    WHERE NOT is_header AND line_text <> ''
),
-- One row per well-formed record and source field.
record_cells AS (
    SELECT line_no, file_name, source_fields.*,
           fields[list_position(names, column_name)] AS written,
           CASE WHEN written NOT IN $markers THEN written END AS value
    FROM records, source_fields
    WHERE len(fields) <= len(names)
)
