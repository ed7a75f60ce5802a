SELECT line_no, item_id, item_total,
       (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(38, 2) AS item_total_calc,
       coalesce(try_cast(item_total_calc AS DECIMAL(10, 2)), item_total) AS corrected_total,
       corrected_total IS DISTINCT FROM item_total AS changed
FROM sales_extract
