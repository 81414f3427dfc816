-- over: retail_layers
SELECT return_status, floor(coalesce(CAST(SUM(CAST(refund_amount AS DECIMAL(38, 9))) AS DOUBLE), 0.0) * 100 + 0.5) / 100 AS refund_total, COUNT(*) AS return_count, COUNT(DISTINCT order_id) AS distinct_orders FROM returns_slice WHERE return_status IS NOT NULL GROUP BY return_status ORDER BY refund_total DESC, return_status
