SELECT count(*) AS orphaned_sales FROM stored_sales ANTI JOIN stored_customers USING (customer_id)
