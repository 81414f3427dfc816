-- over: retail_layers
SELECT * FROM dim_vendor
