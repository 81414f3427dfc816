-- over: retail_layers
SELECT region_name, region_sales, region_profit, region_orders, profit_margin_pct, ROW_NUMBER() OVER (ORDER BY region_sales DESC NULLS LAST, region_name) = 1 AS is_top_sales, ROW_NUMBER() OVER (ORDER BY profit_margin_pct ASC NULLS LAST, region_name) = 1 AS is_lowest_margin FROM (SELECT region_name, SUM(total_sales) AS region_sales, SUM(total_profit) AS region_profit, CAST(SUM(order_count) AS BIGINT) AS region_orders, CASE WHEN SUM(total_sales) > 0 THEN 100.0 * SUM(total_profit) / SUM(total_sales) END AS profit_margin_pct FROM monthly_revenue_by_region GROUP BY region_name)
