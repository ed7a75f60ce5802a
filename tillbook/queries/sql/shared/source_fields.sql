-- The fields of the extract: their place, the type they are stored as, and what that accepts.
source_fields(place, column_name, kind, max_length, required, loaded) AS (
    VALUES (1, 'item_id', 'bigint', NULL, true, true),
           (2, 'sale_id', 'bigint', NULL, true, true),
           (3, 'sale_date', 'date', NULL, true, true),
           (4, 'channel', 'string', 100, false, true),
           (5, 'channel_campaigns', 'string', 100, false, true),
           (6, 'customer_id', 'bigint', NULL, true, true),
           (7, 'first_name', 'string', 100, false, true),
           (8, 'last_name', 'string', 100, false, true),
           (9, 'email', 'string', 150, false, true),
           (10, 'gender', 'string', 50, false, true),
           (11, 'age_range', 'string', 20, false, true),
           (12, 'country', 'string', 100, false, true),
           (13, 'signup_date', 'date', NULL, false, true),
           (14, 'product_id', 'bigint', NULL, true, true),
           (15, 'product_name', 'string', 255, false, true),
           (16, 'category', 'string', 100, false, true),
           (17, 'brand', 'string', 100, false, true),
           (18, 'color', 'string', 50, false, true),
           (19, 'size', 'string', 20, false, true),
           (20, 'catalog_price', 'decimal(10,2)', NULL, false, true),
           (21, 'cost_price', 'decimal(10,2)', NULL, false, true),
           (22, 'quantity', 'int', NULL, true, true),
           (23, 'unit_price', 'decimal(10,2)', NULL, true, true),
           (24, 'original_price', 'decimal(10,2)', NULL, false, true),
           (25, 'discount_applied', 'decimal(10,2)', NULL, false, true),
           (26, 'discount_percent', 'string', 10, false, true),
           (27, 'discounted', 'int', NULL, false, false),
           (28, 'item_total', 'decimal(10,2)', NULL, true, true),
           (29, 'order_note', 'string', NULL, false, false)
)
