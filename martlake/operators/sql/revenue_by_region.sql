-- over: retail_layers
SELECT region_name, revenue, profit, total_rev > 0 AND rs = 1 AS is_strongest, total_rev > 0 AND rw = 1 AS is_weakest FROM (SELECT *, SUM(rev) OVER () AS total_rev, ROW_NUMBER() OVER (ORDER BY revenue DESC, region_name) AS rs, ROW_NUMBER() OVER (ORDER BY revenue, region_name) AS rw FROM (SELECT region_name, coalesce(CAST(SUM(CAST(sales_amount AS DECIMAL(38, 9))) AS DOUBLE), 0.0) AS rev, floor(coalesce(CAST(SUM(CAST(sales_amount AS DECIMAL(38, 9))) AS DOUBLE), 0.0) * 100 + 0.5) / 100 AS revenue, floor(coalesce(CAST(SUM(CAST(profit AS DECIMAL(38, 9))) AS DOUBLE), 0.0) * 100 + 0.5) / 100 AS profit FROM sales_slice GROUP BY region_name)) ORDER BY revenue DESC, region_name
