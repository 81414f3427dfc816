-- over: retail_layers
SELECT 'customers' AS entity, (SELECT COUNT(*) FROM cust_r WHERE failure_reasons = '') AS accepted_count, (SELECT COUNT(*) FROM cust_r WHERE failure_reasons <> '') AS rejected_count
UNION ALL SELECT 'orders', (SELECT COUNT(*) FROM ord_r WHERE failure_reasons = ''), (SELECT COUNT(*) FROM ord_r WHERE failure_reasons <> '')
UNION ALL SELECT 'transactions', (SELECT COUNT(*) FROM txn_r WHERE failure_reasons = ''), (SELECT COUNT(*) FROM txn_r WHERE failure_reasons <> '')
UNION ALL SELECT 'returns', (SELECT COUNT(*) FROM ret_r WHERE failure_reasons = ''), (SELECT COUNT(*) FROM ret_r WHERE failure_reasons <> '')
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM prod_r WHERE failure_reasons = ''), (SELECT COUNT(*) FROM prod_r WHERE failure_reasons <> '')
UNION ALL SELECT 'vendors', (SELECT COUNT(*) FROM vend_r WHERE failure_reasons = ''), (SELECT COUNT(*) FROM vend_r WHERE failure_reasons <> '')
