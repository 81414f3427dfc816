-- over: retail_layers
SELECT * FROM monthly_revenue_by_region
