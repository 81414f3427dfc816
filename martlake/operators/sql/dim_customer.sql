-- over: retail_layers
SELECT customer_id, customer_email, customer_name, segment AS customer_segment, trim(region) AS region_name, CASE trim(region) WHEN 'East' THEN 1 WHEN 'West' THEN 2 WHEN 'North' THEN 3 WHEN 'South' THEN 4 WHEN 'Central' THEN 5 ELSE 99 END AS region_key, country, city, state, postal_code FROM silver_customers
