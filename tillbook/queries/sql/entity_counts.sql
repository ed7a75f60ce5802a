WITH $entities
SELECT entity, n_keys FROM entities
