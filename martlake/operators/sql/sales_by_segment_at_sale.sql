-- over: retail_layers
, history AS (
  SELECT customer_id, row_number() OVER w AS version, customer_name, customer_email, segment, region, country, city, state, postal_code,
    ts AS valid_from, lead(ts) OVER w AS valid_to, lead(ts) OVER w IS NULL AS is_current
  FROM (
    SELECT *, lag(attributes) OVER (PARTITION BY customer_id ORDER BY ts) AS before FROM (
      SELECT *, bronze_ingest_ts AS ts, concat_ws('|', coalesce(customer_name, '~'), coalesce(customer_email, '~'), coalesce(segment, '~'), coalesce(region, '~'), coalesce(country, '~'), coalesce(city, '~'), coalesce(state, '~'), coalesce(postal_code, '~')) AS attributes
      FROM silver_customers
      QUALIFY row_number() OVER (PARTITION BY customer_id, bronze_ingest_ts ORDER BY _source_file_path DESC, customer_name DESC NULLS LAST, customer_email DESC NULLS LAST, segment DESC NULLS LAST, region DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST) = 1))
  WHERE before IS DISTINCT FROM attributes
  WINDOW w AS (PARTITION BY customer_id ORDER BY ts)
),
latest AS (
  SELECT * FROM silver_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY bronze_ingest_ts DESC, customer_id, order_purchase_date) = 1
),
lines AS (
  SELECT strftime(o.order_purchase_date, '%Y-%m') AS year_month, CASE WHEN isnan(t.sales_amount) THEN 0 ELSE t.sales_amount END AS sales,
    (SELECT h FROM history h WHERE h.customer_id = o.customer_id AND (h.version = 1 OR h.valid_from <= o.order_purchase_date)
      AND (h.valid_to IS NULL OR h.valid_to > o.order_purchase_date)) AS old,
    (SELECT h FROM history h WHERE h.customer_id = o.customer_id AND h.is_current) AS new
  FROM silver_transactions t JOIN latest o USING (order_id)
),
sides AS (
  SELECT year_month, old AS h, sales AS sales_then, 0.0 AS sales_now FROM lines WHERE old IS NOT NULL
  UNION ALL SELECT year_month, new, 0.0, sales FROM lines WHERE new IS NOT NULL
)
SELECT year_month, h.segment AS segment,
  CASE WHEN trim(h.region) IN ('East', 'West', 'North', 'South', 'Central') THEN trim(h.region) ELSE 'Other' END AS region_name,
  sum(sales_then) AS sales_then, sum(sales_now) AS sales_now
FROM sides GROUP BY ALL
