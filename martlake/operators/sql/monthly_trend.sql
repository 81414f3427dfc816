-- over: retail_layers
SELECT year_month, floor(coalesce(CAST(SUM(CAST(sales_amount AS DECIMAL(38, 9))) AS DOUBLE), 0.0) * 100 + 0.5) / 100 AS total_sales, floor(coalesce(CAST(SUM(CAST(profit AS DECIMAL(38, 9))) AS DOUBLE), 0.0) * 100 + 0.5) / 100 AS total_profit, COUNT(DISTINCT order_id) AS order_count FROM sales_slice WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month
