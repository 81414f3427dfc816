-- over: retail_layers
SELECT * FROM vendor_return_rate
