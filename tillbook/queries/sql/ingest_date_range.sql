WITH $flat,
$refused_days,
batch AS (FROM loadable WHERE sale_date BETWEEN DATE '2025-06-16' AND DATE '2025-07-13'),
$merged
$joined
