-- over: retail_layers
SELECT 'region_name' AS label_column, 'region_sales' AS measure_column, arg_min(region_name, (-region_sales, region_name)) AS highest_label, MAX(region_sales) AS highest_value, arg_min(region_name, (region_sales, region_name)) AS lowest_label, MIN(region_sales) AS lowest_value, SUM(region_sales) AS total, AVG(region_sales) AS mean FROM (SELECT region_name, SUM(total_sales) AS region_sales FROM monthly_revenue_by_region GROUP BY region_name) WHERE region_sales IS NOT NULL
