-- over: retail_layers
SELECT year_month, landing_month,
  date_diff('month', CAST(year_month || '-01' AS DATE), CAST(landing_month || '-01' AS DATE)) AS months_late, added_rows, added_sales,
  SUM(added_sales) OVER (PARTITION BY year_month ORDER BY landing_month) AS known_sales,
  CASE WHEN SUM(added_sales) OVER (PARTITION BY year_month) > 0 THEN SUM(added_sales) OVER (PARTITION BY year_month ORDER BY landing_month) / SUM(added_sales) OVER (PARTITION BY year_month) END AS known_share
FROM (
  SELECT strftime(o.order_purchase_date, '%Y-%m') AS year_month, strftime(t.bronze_ingest_ts AT TIME ZONE 'UTC', '%Y-%m') AS landing_month,
    COUNT(*) AS added_rows, coalesce(SUM(CASE WHEN NOT isnan(t.sales_amount) THEN t.sales_amount END), 0.0) AS added_sales
  FROM silver_transactions t JOIN silver_orders o USING (order_id) JOIN silver_customers c ON c.customer_id = o.customer_id
  GROUP BY ALL)
