-- over: retail_layers
SELECT h_id AS customer_id, customerid, cust_id, customer_identifier, CASE WHEN h_email_any IS NULL OR trim(h_email_any) = '' THEN 'missing_email' ELSE trim(h_email_any) END AS customer_email, email_address, h_name AS customer_name, full_name, h_segment AS segment, country, CASE WHEN h_swapped THEN state ELSE city END AS city, CASE WHEN h_swapped THEN city ELSE state END AS state, postal_code, h_region AS region, (h_email_any IS NULL OR trim(h_email_any) = '') AS email_missing_flag, failure_reasons, _ingest_timestamp, _source_file_path, _ingest_timestamp AS bronze_ingest_ts FROM cust_r WHERE failure_reasons <> ''
