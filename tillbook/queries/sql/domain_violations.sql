WITH $converted
SELECT column_name, rule_name, count(*) AS n, count(DISTINCT file_name) AS n_files,
       min(line_no) AS first_line_no
FROM converted WHERE rule_name IS NOT NULL GROUP BY ALL
