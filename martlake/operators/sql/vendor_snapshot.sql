-- over: retail_layers
SELECT CAST(json_object('portfolio_refund_rate_pct', CASE WHEN SUM(vendor_gross_sales) <> 0 THEN floor(100.0 * SUM(vendor_refunds) / SUM(vendor_gross_sales) * 100 + 0.5) / 100 END, 'high_risk_vendor_count_20pct_plus', COUNT(*) FILTER (WHERE refund_to_sales_ratio >= 0.20), 'worst_vendor_name', (SELECT vendor_name FROM vendor_return_rate WHERE refund_to_sales_ratio IS NOT NULL ORDER BY refund_to_sales_ratio DESC, vendor_id LIMIT 1), 'worst_vendor_refund_rate_pct', floor(100.0 * MAX(refund_to_sales_ratio) * 100 + 0.5) / 100) AS VARCHAR) AS payload FROM vendor_return_rate
