WITH $records,
expected AS (SELECT list(column_name) AS wanted FROM source_fields)
SELECT file_name, len(names)::INT AS n_columns,
       array_to_string(list_sort([n FOR n IN wanted IF n NOT IN names]), ',') AS absent_columns,
       array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN wanted])), ',') AS extra_columns,
       count(*) FILTER (NOT is_header AND line_text <> '') AS n_records,
       count(*) FILTER (line_text <> '' AND len(fields) < len(names)) AS n_short,
       count(*) FILTER (len(fields) > len(names)) AS n_malformed,
       count(*) FILTER (NOT is_header AND line_text = '') AS n_empty
FROM split_lines JOIN headers USING (file_name), expected
GROUP BY file_name, names, wanted
