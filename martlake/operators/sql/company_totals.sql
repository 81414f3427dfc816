-- over: retail_layers
SELECT coalesce(SUM(total_sales), 0.0) AS company_total_sales, coalesce(SUM(total_profit), 0.0) AS company_total_profit, CAST(coalesce(SUM(order_count), 0) AS BIGINT) AS company_total_orders, coalesce(SUM(total_quantity), 0.0) AS company_total_quantity FROM monthly_revenue_by_region
