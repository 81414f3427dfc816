-- over: retail_layers
SELECT order_id, product_id, sales, h_sales AS sales_amount, h_quantity AS quantity, h_discount AS discount, h_profit AS profit, h_profit IS NULL AS profit_missing_flag, quantity AS quantity_raw, discount AS discount_raw, profit AS profit_raw, payment_type, payment_installments, failure_reasons, _ingest_timestamp, _source_file_path, _ingest_timestamp AS bronze_ingest_ts FROM txn_r WHERE failure_reasons <> ''
