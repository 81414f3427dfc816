-- over: retail_layers
SELECT * FROM fact_sales
