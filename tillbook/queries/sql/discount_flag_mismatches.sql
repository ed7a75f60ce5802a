WITH $flat
SELECT line_no, item_id, discounted, percent_num AS discount_percent_num,
       if(discounted = 0, 'unflagged_discount', 'flag_without_discount') AS kind
FROM flat
WHERE (percent_num > 0 AND discounted = 0) OR (percent_num = 0 AND discounted = 1)
