WITH $entities
SELECT entity, n_rows, n_keys, 100 * (1 - n_keys / nullif(n_rows, 0)) AS repeated_pct,
       n_keys * n_columns AS cells, 100 * (1 - sum(cells) OVER () / nullif(29 * n_rows, 0)) AS saved_pct
FROM entities
