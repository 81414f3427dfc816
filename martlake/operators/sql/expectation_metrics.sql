-- over: retail_layers
SELECT entity, expectation, COUNT(*) FILTER (WHERE ok) AS passed_count, COUNT(*) FILTER (WHERE NOT ok) AS failed_count FROM (
  SELECT 'customers' AS entity, 'valid_customer_id' AS expectation, customer_id IS NOT NULL AS ok FROM silver_customers
  UNION ALL SELECT 'orders', 'valid_order_id', order_id IS NOT NULL FROM silver_orders
  UNION ALL SELECT 'orders', 'valid_customer_id', customer_id IS NOT NULL FROM silver_orders
  UNION ALL SELECT 'orders', 'valid_purchase_date', order_purchase_date IS NOT NULL FROM silver_orders
  UNION ALL SELECT 'orders', 'valid_vendor_id', coalesce(regexp_full_match(vendor_id, 'VEN[0-9]{2}'), false) FROM silver_orders
  UNION ALL SELECT 'transactions', 'valid_order_id', order_id IS NOT NULL FROM silver_transactions
  UNION ALL SELECT 'transactions', 'valid_product_id', product_id IS NOT NULL FROM silver_transactions
  UNION ALL SELECT 'returns', 'valid_order_id', order_id IS NOT NULL FROM silver_returns
  UNION ALL SELECT 'returns', 'valid_refund_amount', refund_amount IS NOT NULL FROM silver_returns
  UNION ALL SELECT 'returns', 'valid_return_date', return_date IS NOT NULL FROM silver_returns
  UNION ALL SELECT 'products', 'valid_product_id', product_id IS NOT NULL FROM silver_products
  UNION ALL SELECT 'vendors', 'valid_vendor_id', vendor_id IS NOT NULL FROM silver_vendors
) GROUP BY entity, expectation
