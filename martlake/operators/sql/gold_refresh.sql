-- over: retail_layers
SELECT 'dim_region' AS table_name, (SELECT COUNT(DISTINCT region_key) FROM cust_keyed) AS row_count
UNION ALL SELECT 'dim_date', (SELECT COUNT(*) FROM (SELECT CAST(order_purchase_date AS DATE) AS d FROM silver_orders UNION SELECT return_date FROM silver_returns) WHERE d IS NOT NULL)
UNION ALL SELECT 'dim_customer', (SELECT COUNT(*) FROM silver_customers)
UNION ALL SELECT 'dim_product', (SELECT COUNT(*) FROM silver_products)
UNION ALL SELECT 'dim_vendor', (SELECT COUNT(*) FROM silver_vendors)
UNION ALL SELECT 'fact_sales', (SELECT COUNT(*) FROM fact_sales)
UNION ALL SELECT 'fact_return', (SELECT COUNT(*) FROM fact_return)
UNION ALL SELECT 'monthly_revenue_by_region', (SELECT COUNT(*) FROM monthly_revenue_by_region)
UNION ALL SELECT 'customer_return_summary', (SELECT COUNT(*) FROM customer_return_summary)
UNION ALL SELECT 'vendor_return_rate', (SELECT COUNT(*) FROM vendor_return_rate)
UNION ALL SELECT 'product_region_monthly', (SELECT COUNT(*) FROM product_region_monthly)
