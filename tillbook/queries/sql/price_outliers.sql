WITH priced AS (FROM sales_extract WHERE product_id IS NOT NULL AND unit_price > 0),
medians AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price,
           count(*) AS n_prices
    FROM priced GROUP BY product_id
)
SELECT line_no, item_id, product_id, unit_price, median_price, n_prices,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id)
WHERE unit_price > 10 * median_price OR 10 * unit_price < median_price
