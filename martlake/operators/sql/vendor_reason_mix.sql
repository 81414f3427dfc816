-- over: retail_layers
SELECT vendor_id, return_reason, return_count, floor(coalesce(refund, 0.0) * 100 + 0.5) / 100 AS refund_total, return_count / SUM(return_count) OVER (PARTITION BY vendor_id) AS share_of_vendor_returns FROM (SELECT vendor_id, lower(trim(return_reason)) AS return_reason, COUNT(*) AS return_count, CAST(SUM(CAST(refund_amount AS DECIMAL(38, 9))) AS DOUBLE) AS refund FROM fact_return GROUP BY ALL)
