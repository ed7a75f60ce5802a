WITH $flat
SELECT column_name,
       CASE WHEN column_name = 'original_price' THEN
           100 * (SELECT count(*) FROM flat WHERE original_price = catalog_price) / nullif(n_rows, 0)
       END AS equal_pct,
       CASE WHEN n_distinct = 1 THEN 'constant'
            WHEN column_name = 'original_price'
                 AND (SELECT bool_and((original_price = catalog_price) IS TRUE) FROM flat)
                THEN 'duplicate'
            ELSE 'keep' END AS verdict
FROM column_counts
