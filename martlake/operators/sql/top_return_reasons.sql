-- over: retail_layers
SELECT return_reason, COUNT(*) AS return_count, floor(coalesce(CAST(SUM(CAST(refund_amount AS DECIMAL(38, 9))) AS DOUBLE), 0.0) * 100 + 0.5) / 100 AS refund_total FROM returns_slice WHERE return_reason IS NOT NULL GROUP BY return_reason ORDER BY return_count DESC, return_reason LIMIT 10
