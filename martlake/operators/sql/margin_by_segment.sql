-- over: retail_layers
SELECT customer_segment, floor(rev * 100 + 0.5) / 100 AS revenue, floor(prof * 100 + 0.5) / 100 AS profit, CASE WHEN rev > 0 THEN floor(100.0 * prof / rev * 10 + 0.5) / 10 ELSE 0.0 END AS profit_margin_pct FROM (SELECT customer_segment, coalesce(CAST(SUM(CAST(sales_amount AS DECIMAL(38, 9))) AS DOUBLE), 0.0) AS rev, coalesce(CAST(SUM(CAST(profit AS DECIMAL(38, 9))) AS DOUBLE), 0.0) AS prof FROM sales_slice WHERE customer_segment IS NOT NULL GROUP BY customer_segment) ORDER BY revenue DESC, customer_segment
