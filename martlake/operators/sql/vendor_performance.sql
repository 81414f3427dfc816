-- over: retail_layers
SELECT vendor_name, gross AS vendor_gross_sales, CASE WHEN gross <> 0 THEN floor(100.0 * prof / gross * 10 + 0.5) / 10 ELSE 0.0 END AS profit_margin_pct FROM (SELECT vendor_name, floor(coalesce(CAST(SUM(CAST(s.sales_amount AS DECIMAL(38, 9))) AS DOUBLE), 0.0) * 100 + 0.5) / 100 AS gross, coalesce(CAST(SUM(CAST(coalesce(s.profit, 0.0) AS DECIMAL(38, 9))) AS DOUBLE), 0.0) AS prof FROM sales_slice s JOIN dim_vendor v ON s.vendor_id = v.vendor_id GROUP BY vendor_name) ORDER BY vendor_gross_sales DESC NULLS LAST, vendor_name LIMIT 10
