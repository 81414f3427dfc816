-- over: retail_layers
SELECT entity_name, CASE issue_type WHEN 'null_customer_id' THEN 'customer_id' WHEN 'Not_valid_segment_or_null' THEN 'segment' WHEN 'non_us_country' THEN 'country' WHEN 'null_order_id' THEN 'order_id' WHEN 'null_order_id_or_not_valid' THEN 'order_id' WHEN 'unparseable_order_purchase_date' THEN 'order_purchase_date' WHEN 'null_ship_mode' THEN 'ship_mode' WHEN 'null_vendor_id' THEN 'vendor_id' WHEN 'invalid_vendor_id' THEN 'vendor_id' WHEN 'null_product_id' THEN 'product_id' WHEN 'null_quantity' THEN 'quantity' WHEN 'non_positive_quantity_or_null' THEN 'quantity' WHEN 'unparseable_sales' THEN 'sales_amount' WHEN 'negative_sales' THEN 'sales_amount' WHEN 'null_payment_type' THEN 'payment_type' WHEN 'null_refund_amount_or_not_valid' THEN 'refund_amount' WHEN 'unparseable_return_date' THEN 'return_date' WHEN 'invalid_return_status' THEN 'return_status' WHEN 'null_return_reason_or_not_valid' THEN 'return_reason' WHEN 'empty_product_name' THEN 'product_name' WHEN 'null_vendor_name' THEN 'vendor_name' ELSE '(see Silver rule for this entity)' END AS field_affected, issue_type, COUNT(*) AS rejected_record_count FROM (
  SELECT 'customers' AS entity_name, trim(unnest(string_split(failure_reasons, ';'))) AS issue_type FROM cust_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'orders', trim(unnest(string_split(failure_reasons, ';'))) FROM ord_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'transactions', trim(unnest(string_split(failure_reasons, ';'))) FROM txn_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'returns', trim(unnest(string_split(failure_reasons, ';'))) FROM ret_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'products', trim(unnest(string_split(failure_reasons, ';'))) FROM prod_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'vendors', trim(unnest(string_split(failure_reasons, ';'))) FROM vend_r WHERE failure_reasons <> ''
) WHERE issue_type <> '' GROUP BY entity_name, issue_type
