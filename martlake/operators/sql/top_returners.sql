-- over: retail_layers
SELECT customer_id, region_key, region_name, return_count, floor(total_refund_amount * 100 + 0.5) / 100 AS total_refund_amount, floor(avg_refund_amount * 100 + 0.5) / 100 AS avg_refund_amount FROM customer_return_summary ORDER BY return_count DESC, customer_id, region_key LIMIT 10
