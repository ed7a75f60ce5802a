-- The days that a daily load refuses. Needs flat.
refused_days AS (
    SELECT day FROM flat SEMI JOIN faults USING (line_no)
    UNION
    SELECT day FROM flat GROUP BY day, sale_id HAVING abs(sum(item_total)) >= 100000000
    UNION
    SELECT day FROM flat
    WHERE EXISTS (FROM faults WHERE column_name = 'sale_date' AND rule_name = 'unreadable')
),
loadable AS (SELECT *, sale_date AS load_no FROM typed ANTI JOIN refused_days ON sale_date = day)
