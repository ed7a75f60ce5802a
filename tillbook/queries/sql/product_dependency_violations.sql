WITH $flat
SELECT product_id, count(DISTINCT product_name) AS n_names, count(DISTINCT category) AS n_categories,
       count(DISTINCT brand) AS n_brands, count(DISTINCT color) AS n_colors,
       count(DISTINCT size) AS n_sizes
FROM flat WHERE product_id IS NOT NULL GROUP BY product_id HAVING n_names > 1 OR n_categories > 1
