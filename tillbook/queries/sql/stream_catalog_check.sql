SELECT line_no, item_id, e.product_id, original_price, p.catalog_price AS stored_price,
       if(p.product_id IS NULL, 'unknown_product', 'price_differs') AS problem
FROM sales_extract e LEFT JOIN stored_products p ON p.product_id = e.product_id
WHERE e.product_id IS NOT NULL AND (p.product_id IS NULL OR original_price <> p.catalog_price)
