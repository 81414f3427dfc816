-- over: retail_layers
SELECT entity_name, issue_type, landing_month, COUNT(*) AS rejected_rows FROM (
  SELECT 'customers' AS entity_name, strftime(_ingest_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS landing_month, trim(unnest(string_split(failure_reasons, ';'))) AS issue_type FROM cust_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'orders', strftime(_ingest_timestamp AT TIME ZONE 'UTC', '%Y-%m'), trim(unnest(string_split(failure_reasons, ';'))) FROM ord_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'transactions', strftime(_ingest_timestamp AT TIME ZONE 'UTC', '%Y-%m'), trim(unnest(string_split(failure_reasons, ';'))) FROM txn_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'returns', strftime(_ingest_timestamp AT TIME ZONE 'UTC', '%Y-%m'), trim(unnest(string_split(failure_reasons, ';'))) FROM ret_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'products', strftime(_ingest_timestamp AT TIME ZONE 'UTC', '%Y-%m'), trim(unnest(string_split(failure_reasons, ';'))) FROM prod_r WHERE failure_reasons <> ''
  UNION ALL SELECT 'vendors', strftime(_ingest_timestamp AT TIME ZONE 'UTC', '%Y-%m'), trim(unnest(string_split(failure_reasons, ';'))) FROM vend_r WHERE failure_reasons <> ''
) WHERE issue_type <> '' GROUP BY ALL
