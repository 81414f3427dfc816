-- over: retail_layers
SELECT DISTINCT c.region_key, n.region_name FROM cust_keyed c JOIN region_names n ON c.region_key = n.region_key
