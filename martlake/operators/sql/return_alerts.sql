-- over: retail_layers
SELECT (SELECT COUNT(*) FROM customer_return_summary WHERE return_count >= 5) AS high_risk_customers, (SELECT COUNT(*) FROM returns_slice WHERE return_status = 'Pending') AS pending_returns
