-- Of the changes to each old id, the latest.
counting AS (
    SELECT table_name, old_id, arg_max(new_id, change_id) AS new_id
    FROM (
        SELECT 'customers', change_id, old_customer_id, new_customer_id FROM key_changes
        UNION ALL SELECT 'products', change_id, old_product_id, new_product_id FROM key_changes
        UNION ALL SELECT 'sales', change_id, old_sale_id, new_sale_id FROM key_changes
    ) AS changes(table_name, change_id, old_id, new_id)
    WHERE old_id <> new_id
    GROUP BY ALL
)
