WITH $flat
SELECT line_no, item_id, sale_id, product_id, quantity, unit_price, original_price,
       discount_applied, discount_percent, item_total
FROM typed
