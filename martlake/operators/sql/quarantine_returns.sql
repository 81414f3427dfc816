-- over: retail_layers
SELECT h_order_id AS order_id, h_reason AS return_reason, h_amount AS refund_amount, h_date AS return_date, h_status AS return_status, orderid, reason, amount, date_of_return, status, order_id AS order_id_raw, return_reason AS return_reason_raw, refund_amount AS refund_amount_raw, return_date AS return_date_raw, return_status AS return_status_raw, failure_reasons, _ingest_timestamp, _source_file_path, _ingest_timestamp AS bronze_ingest_ts FROM ret_r WHERE failure_reasons <> ''
