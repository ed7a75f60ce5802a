WITH $flat,
batch AS (SELECT *, 1 AS load_no FROM good),
$fresh,
rebuilt AS ($joined),
pairs AS (
    SELECT g::MAP(VARCHAR, VARCHAR) AS given, r::MAP(VARCHAR, VARCHAR) AS kept
    FROM good g JOIN rebuilt r USING (item_id)
)
SELECT column_name, count(given) AS n_rows,
       count(*) FILTER (given[column_name] IS DISTINCT FROM kept[column_name]) AS n_lost
FROM source_fields LEFT JOIN pairs ON true
WHERE loaded
GROUP BY ALL
