WITH $flat
SELECT line_no, item_id, percent_num AS discount_percent_num,
       CASE WHEN discount_percent IS NULL THEN 'missing' WHEN percent_num IS NULL THEN 'unreadable'
            ELSE 'ok' END AS status
FROM flat
