SELECT i.*, s.* EXCLUDE (sale_id), c.* EXCLUDE (customer_id), p.* EXCLUDE (product_id)
FROM sale_items i
LEFT JOIN sales s ON s.sale_id = i.sale_id
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
