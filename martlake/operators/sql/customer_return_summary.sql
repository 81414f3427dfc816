-- over: retail_layers
SELECT * FROM customer_return_summary
