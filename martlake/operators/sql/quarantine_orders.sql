-- over: retail_layers
SELECT order_id, customer_id, vendor_id, h_ship_mode AS ship_mode, order_status, order_purchase_date, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, p_purchase AS order_purchase_ts, coalesce(p_approved, p_purchase) AS order_approved_ts, p_carrier AS order_delivered_carrier_ts, p_delivered AS order_delivered_customer_ts, p_estimated AS order_estimated_delivery_ts, p_approved IS NULL AS auto_approved_flag, p_carrier IS NULL AS carrier_delay_flag, p_delivered IS NULL AS customer_delay_flag, CASE WHEN p_carrier IS NULL THEN 'Not picked' ELSE 'Picked up / in transit' END AS carrier_fulfillment_status, CASE WHEN p_delivered IS NULL THEN 'Not delivered' ELSE 'Delivered' END AS customer_delivery_status, failure_reasons, _ingest_timestamp, _source_file_path, _ingest_timestamp AS bronze_ingest_ts FROM ord_r WHERE failure_reasons <> ''
