WITH $converted
SELECT line_no, $typed_record, n_failed
FROM (
    SELECT line_no, map(list(column_name), list(stored)) AS v,
           (count(*) FILTER (rule_name IN ('unreadable', 'overflow')))::INT AS n_failed
    FROM converted GROUP BY ALL
)
