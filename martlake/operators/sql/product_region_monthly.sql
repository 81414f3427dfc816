-- over: retail_layers
SELECT * FROM product_region_monthly
