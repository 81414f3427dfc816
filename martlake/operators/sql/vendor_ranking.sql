-- over: retail_layers
SELECT 'top' AS role, rank_desc, vendor_id, vendor_name, refund_to_sales_pct, vendor_gross_sales, vendor_refunds
FROM (SELECT *, 100.0 * refund_to_sales_ratio AS refund_to_sales_pct,
        CAST(ROW_NUMBER() OVER (ORDER BY refund_to_sales_ratio DESC NULLS LAST, vendor_id, vendor_name) AS INTEGER) AS rank_desc
      FROM vendor_return_rate)
WHERE rank_desc <= 5
UNION ALL
SELECT 'lowest', rank_desc, vendor_id, vendor_name, refund_to_sales_pct, vendor_gross_sales, vendor_refunds
FROM (SELECT *, 100.0 * refund_to_sales_ratio AS refund_to_sales_pct,
        CAST(ROW_NUMBER() OVER (ORDER BY refund_to_sales_ratio DESC NULLS LAST, vendor_id, vendor_name) AS INTEGER) AS rank_desc,
        ROW_NUMBER() OVER (ORDER BY refund_to_sales_ratio ASC NULLS LAST, vendor_id, vendor_name) AS rank_low
      FROM vendor_return_rate)
WHERE rank_low = 1
