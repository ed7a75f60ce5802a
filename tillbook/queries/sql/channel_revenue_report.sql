SELECT (3 - bit_count(grouping(sale_month, channel, channel_campaigns)))::INT AS depth,
       sale_month, channel, channel_campaigns, count(DISTINCT sale_id) AS n_sales,
       count(DISTINCT customer_id) AS n_customers, sum(quantity)::BIGINT AS units,
       sum(item_total)::DECIMAL(20, 2) AS revenue,
       sum(quantity::DECIMAL(20, 0) * coalesce(discount_applied, 0))::DECIMAL(38, 2) AS discount_given
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM stored_sales)
JOIN stored_sale_items USING (sale_id)
GROUP BY ROLLUP (sale_month, channel, channel_campaigns)
HAVING count(*) > 0
