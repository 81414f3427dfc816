-- over: retail_layers
SELECT coalesce(SUM(vendor_gross_sales), 0.0) AS total_vendor_sales, coalesce(SUM(vendor_refunds), 0.0) AS total_vendor_refunds, 100.0 * coalesce(SUM(vendor_refunds), 0.0) / greatest(coalesce(SUM(vendor_gross_sales), 0.0), 1e-9) AS portfolio_refund_rate_pct, COUNT(*) AS vendor_count, COUNT(*) FILTER (WHERE refund_to_sales_ratio >= 0.20) AS high_risk_vendor_count FROM vendor_return_rate
