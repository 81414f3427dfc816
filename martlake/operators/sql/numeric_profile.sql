-- over: retail_layers
SELECT 'total_sales' AS column_name, SUM(total_sales) AS sum, AVG(total_sales) AS mean, MIN(total_sales) AS min, MAX(total_sales) AS max FROM monthly_revenue_by_region UNION ALL SELECT 'total_profit', SUM(total_profit), AVG(total_profit), MIN(total_profit), MAX(total_profit) FROM monthly_revenue_by_region UNION ALL SELECT 'order_count', SUM(order_count), AVG(order_count), MIN(order_count), MAX(order_count) FROM monthly_revenue_by_region UNION ALL SELECT 'total_quantity', SUM(total_quantity), AVG(total_quantity), MIN(total_quantity), MAX(total_quantity) FROM monthly_revenue_by_region
