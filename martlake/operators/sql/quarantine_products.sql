-- over: retail_layers
SELECT product_id, product_name, categories, category, sub_category, brand, unit_price, last_updated, failure_reasons, _ingest_timestamp, _source_file_path FROM prod_r WHERE failure_reasons <> ''
