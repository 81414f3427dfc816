-- over: retail_layers
SELECT vendor_id, vendor_name, failure_reasons, _ingest_timestamp, _source_file_path FROM vend_r WHERE failure_reasons <> ''
