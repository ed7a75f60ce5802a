WITH $flat
SELECT DISTINCT sale_id, sale_date, customer_id, channel, channel_campaigns,
       if(sale_id IS NULL, NULL, coalesce(sum(item_total) OVER sale, 0))::DECIMAL(20, 2) AS total_amount,
       if(sale_id IS NULL, NULL, count(*) OVER sale) AS n_lines
FROM typed WHERE sale_date IS NOT NULL
WINDOW sale AS (PARTITION BY sale_id, sale_date)
