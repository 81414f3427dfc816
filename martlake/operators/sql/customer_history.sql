-- over: retail_layers
SELECT customer_id, row_number() OVER w AS version, customer_name, customer_email, segment, region, country, city, state, postal_code,
  ts AS valid_from, lead(ts) OVER w AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM (
  SELECT *, lag(attributes) OVER (PARTITION BY customer_id ORDER BY ts) AS before FROM (
    SELECT *, bronze_ingest_ts AS ts, concat_ws('|', coalesce(customer_name, '~'), coalesce(customer_email, '~'), coalesce(segment, '~'), coalesce(region, '~'), coalesce(country, '~'), coalesce(city, '~'), coalesce(state, '~'), coalesce(postal_code, '~')) AS attributes
    FROM silver_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id, bronze_ingest_ts ORDER BY _source_file_path DESC, customer_name DESC NULLS LAST, customer_email DESC NULLS LAST, segment DESC NULLS LAST, region DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST) = 1))
WHERE before IS DISTINCT FROM attributes
WINDOW w AS (PARTITION BY customer_id ORDER BY ts)
