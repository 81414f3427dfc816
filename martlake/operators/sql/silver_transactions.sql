-- over: retail_layers
SELECT * FROM silver_transactions
