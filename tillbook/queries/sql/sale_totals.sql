WITH $flat
SELECT sale_id, sale_date, count(*) AS n_lines,
       coalesce(sum(item_total), 0)::DECIMAL(20, 2) AS total_amount, max(line_no) AS last_line_no
FROM typed WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
