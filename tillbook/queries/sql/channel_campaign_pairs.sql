WITH $flat
SELECT channel, channel_campaigns, count(*) AS n_rows,
       (row_number() OVER (ORDER BY channel NULLS LAST, channel_campaigns NULLS LAST))::INT AS place
FROM flat GROUP BY channel, channel_campaigns
