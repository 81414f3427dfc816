-- over: retail_layers
SELECT customer_id, customer_email, customer_name, segment, country, city, state, postal_code, region, email_missing_flag, _source_file_path, bronze_ingest_ts FROM silver_customers
