WITH $flat,
source AS (
    FROM typed WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1
),
compared AS (
    SELECT item_id, line_no, s.sale_id,
           concat_ws(',',
               if(e.discount_applied IS DISTINCT FROM s.discount_applied, 'discount_applied', NULL),
               if(e.discount_percent IS DISTINCT FROM s.discount_percent, 'discount_percent', NULL),
               if(e.item_total IS DISTINCT FROM s.item_total, 'item_total', NULL),
               if(e.original_price IS DISTINCT FROM s.original_price, 'original_price', NULL),
               if(e.product_id IS DISTINCT FROM s.product_id, 'product_id', NULL),
               if(e.quantity IS DISTINCT FROM s.quantity, 'quantity', NULL),
               if(e.sale_id IS DISTINCT FROM s.sale_id, 'sale_id', NULL),
               if(e.unit_price IS DISTINCT FROM s.unit_price, 'unit_price', NULL)) AS differing
    FROM source e FULL JOIN stored_sale_items s USING (item_id)
)
SELECT item_id, line_no,
       CASE WHEN compared.sale_id IS NULL THEN 'not_loaded'
            WHEN line_no IS NOT NULL AND differing <> '' THEN 'differs'
            WHEN line_no IS NULL AND sale_date BETWEEN first_day AND last_day THEN 'withdrawn'
       END AS status,
       if(status = 'differs', differing, NULL) AS differing_columns
FROM compared LEFT JOIN stored_sales USING (sale_id),
     (SELECT min(day) AS first_day, max(day) AS last_day FROM flat)
WHERE status IS NOT NULL
