-- over: retail_layers
SELECT 'transactions' AS source, (SELECT COUNT(*) FROM silver_transactions) AS clean_rows,
  (SELECT COUNT(*) FROM silver_transactions t WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = t.order_id)) AS no_order,
  (SELECT COUNT(*) FROM silver_transactions t WHERE EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = t.order_id)
     AND NOT EXISTS (SELECT 1 FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id WHERE o.order_id = t.order_id)) AS no_customer,
  (SELECT COUNT(*) FROM fact_sales) AS joined_rows
UNION ALL
SELECT 'returns', (SELECT COUNT(*) FROM silver_returns),
  (SELECT COUNT(*) FROM silver_returns t WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = t.order_id)),
  (SELECT COUNT(*) FROM silver_returns t WHERE EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = t.order_id)
     AND NOT EXISTS (SELECT 1 FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id WHERE o.order_id = t.order_id)),
  (SELECT COUNT(*) FROM fact_return)
