SELECT sale_id, sale_date, total_amount, coalesce(sum(item_total), 0)::DECIMAL(20, 2) AS line_total,
       count(item_id) AS n_lines, (total_amount - line_total)::DECIMAL(38, 2) AS difference
FROM stored_sales LEFT JOIN stored_sale_items USING (sale_id)
GROUP BY sale_id, sale_date, total_amount
HAVING total_amount IS DISTINCT FROM line_total
