WITH $flat
SELECT day AS sale_day, count(*) AS n_rows, count(is_bad) AS n_bad,
       count(*) FILTER (arrived_at > day + 1 + TIME '02:00:00') AS n_late,
       count(*) FILTER (abs(item_total - quantity::DECIMAL(20, 0) * unit_price) > 0.01) AS n_mismatched
FROM flat LEFT JOIN (SELECT DISTINCT line_no, true AS is_bad FROM faults) USING (line_no)
GROUP BY day
