-- over: retail_layers
SELECT CAST(f.region_key AS INTEGER) AS region_key, n.region_name, printf('%04d-%02d', CAST(floor((f.last_x + s.step - 1) / 12) AS INTEGER), CAST(f.last_x + s.step - 12 * floor((f.last_x + s.step - 1) / 12) AS INTEGER)) AS year_month, CAST(s.step AS INTEGER) AS step, f.a + f.b * (f.last_x + s.step) AS forecast_sales FROM (SELECT region_key, max(x) AS last_x, CASE WHEN regr_slope(y, x) IS NULL OR isnan(regr_slope(y, x)) THEN 0.0 ELSE regr_slope(y, x) END AS b, CASE WHEN regr_slope(y, x) IS NULL OR isnan(regr_slope(y, x)) THEN avg(y) ELSE regr_intercept(y, x) END AS a FROM (SELECT region_key, CAST(12 * CAST(substr(year_month, 1, 4) AS INTEGER) + CAST(substr(year_month, 6, 2) AS INTEGER) AS DOUBLE) AS x, total_sales AS y FROM monthly_revenue_by_region WHERE total_sales IS NOT NULL) GROUP BY region_key) f CROSS JOIN (SELECT * FROM range(1, 4) AS r(step)) s JOIN region_names n ON f.region_key = n.region_key
