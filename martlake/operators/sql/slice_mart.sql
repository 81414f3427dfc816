-- over: retail_layers
SELECT * FROM sales_slice
