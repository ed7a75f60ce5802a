SELECT line_no, item_id, sale_id, quantity, unit_price, item_total,
       (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(38, 2) AS item_total_calc,
       (item_total - item_total_calc)::DECIMAL(38, 2) AS difference
FROM sales_extract
WHERE abs(difference) > 0.01
