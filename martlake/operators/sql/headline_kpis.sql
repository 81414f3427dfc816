-- over: retail_layers
SELECT coalesce(CAST(SUM(CAST(sales_amount AS DECIMAL(38, 9))) AS DOUBLE), 0.0) AS total_revenue, coalesce(CAST(SUM(CAST(profit AS DECIMAL(38, 9))) AS DOUBLE), 0.0) AS total_profit, COUNT(DISTINCT order_id) AS total_orders, CAST(trunc(coalesce(SUM(CAST(quantity AS DECIMAL(38, 9))), 0)) AS BIGINT) AS total_quantity, CASE WHEN SUM(sales_amount) > 0 THEN floor(100.0 * CAST(SUM(CAST(profit AS DECIMAL(38, 9))) AS DOUBLE) / CAST(SUM(CAST(sales_amount AS DECIMAL(38, 9))) AS DOUBLE) * 10 + 0.5) / 10 ELSE 0.0 END AS profit_margin_pct FROM sales_slice
