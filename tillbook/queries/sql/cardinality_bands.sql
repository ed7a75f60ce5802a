WITH $flat
SELECT column_name, 100 * n_distinct / nullif(n_rows, 0) AS pct, if(pct > 90, 'high', 'low') AS band
FROM column_counts WHERE pct > 90 OR pct < 10
