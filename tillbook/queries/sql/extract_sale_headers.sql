WITH $flat
SELECT min(line_no) AS first_line_no, sale_id, sale_date, customer_id, channel, channel_campaigns,
       count(*) AS n_rows
FROM typed GROUP BY ALL
