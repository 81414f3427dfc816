-- over: retail_layers
SELECT entity_name, issue_type, COUNT(*) AS rejected_record_count FROM (
  SELECT 'customers' AS entity_name, trim(unnest(string_split(failure_reasons, ';'))) AS issue_type FROM cust_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'orders', trim(unnest(string_split(failure_reasons, ';'))) FROM ord_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'transactions', trim(unnest(string_split(failure_reasons, ';'))) FROM txn_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'returns', trim(unnest(string_split(failure_reasons, ';'))) FROM ret_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'products', trim(unnest(string_split(failure_reasons, ';'))) FROM prod_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'vendors', trim(unnest(string_split(failure_reasons, ';'))) FROM vend_r WHERE failure_reasons <> ''
) WHERE issue_type <> '' GROUP BY entity_name, issue_type
