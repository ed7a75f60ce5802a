WITH $flat,
batch AS (SELECT *, 1 AS load_no FROM good),
$fresh
$joined
