-- over: retail_layers
SELECT CAST(json_object('total_sales', CASE WHEN COUNT(*) > 0 THEN floor(SUM(total_sales) * 100 + 0.5) / 100 END, 'total_profit', CASE WHEN COUNT(*) > 0 THEN floor(SUM(total_profit) * 100 + 0.5) / 100 END, 'top_region', arg_min(region_name, (total_sales IS NULL, -total_sales, region_name, year_month))) AS VARCHAR) AS payload FROM monthly_revenue_by_region
