-- over: retail_layers
SELECT customer_segment, COUNT(*) AS cnt FROM dim_customer WHERE customer_segment IS NOT NULL GROUP BY customer_segment
