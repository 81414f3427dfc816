-- Silver and gold layers as plain SQL views over the raw tables (DuckDB dialect).
-- Used as the shared prefix of the per-query statements in this folder: a
-- statement is "WITH " + this list + its own SELECT. Unreadable values are NULL.
cust_h AS (
  SELECT *,
    coalesce(trim(customer_id), trim(customerid), trim(cust_id), trim(customer_identifier)) AS h_id,
    coalesce(customer_email, email_address) AS h_email_any,
    coalesce(customer_name, full_name) AS h_name,
    CASE WHEN upper(trim(segment)) IN ('CORP', 'CORPORATE') THEN 'Corporate'
         WHEN upper(trim(segment)) IN ('CONS', 'CONSUMER', 'COSUMER') THEN 'Consumer'
         WHEN upper(trim(segment)) IN ('HO', 'HOME OFFICE') THEN 'Home Office'
         ELSE array_to_string(list_transform(string_split(lower(trim(segment)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')
    END AS h_segment,
    CASE WHEN upper(trim(region)) IN ('E', 'EAST') THEN 'East'
         WHEN upper(trim(region)) IN ('W', 'WEST') THEN 'West'
         WHEN upper(trim(region)) IN ('N', 'NORTH') THEN 'North'
         WHEN upper(trim(region)) IN ('S', 'SOUTH') THEN 'South'
         WHEN upper(trim(region)) IN ('C', 'CENTRAL') THEN 'Central'
         ELSE array_to_string(list_transform(string_split(lower(trim(region)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')
    END AS h_region,
    contains(lower(_source_file_path), 'customers_4') AS h_swapped
  FROM bronze_customers
),
cust_r AS (
  SELECT *, concat_ws(';',
    CASE WHEN h_id IS NULL OR h_id = '' THEN 'null_customer_id' END,
    CASE WHEN h_segment IS NULL THEN 'Not_valid_segment_or_null' END,
    CASE WHEN country IS NOT NULL AND trim(country) <> 'United States' THEN 'non_us_country' END) AS failure_reasons
  FROM cust_h
),
silver_customers AS (
  SELECT h_id AS customer_id,
    CASE WHEN h_email_any IS NULL OR trim(h_email_any) = '' THEN 'missing_email' ELSE trim(h_email_any) END AS customer_email,
    h_name AS customer_name, h_segment AS segment, country,
    CASE WHEN h_swapped THEN state ELSE city END AS city,
    CASE WHEN h_swapped THEN city ELSE state END AS state,
    postal_code, h_region AS region,
    (h_email_any IS NULL OR trim(h_email_any) = '') AS email_missing_flag,
    _source_file_path, _ingest_timestamp AS bronze_ingest_ts
  FROM cust_r WHERE failure_reasons = ''
),
ord_h AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(order_purchase_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(order_purchase_date, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(order_purchase_date, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}') THEN try_strptime(order_purchase_date, '%Y-%m-%d %H:%M')
      WHEN regexp_full_match(order_purchase_date, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_date, '%Y-%m-%d %H:%M:%S')
    END AS p_purchase,
    CASE
      WHEN regexp_full_match(order_approved_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(order_approved_at, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M')
      WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S')
    END AS p_approved,
    CASE
      WHEN regexp_full_match(order_delivered_carrier_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M')
      WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S')
    END AS p_carrier,
    CASE
      WHEN regexp_full_match(order_delivered_customer_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M')
      WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')
    END AS p_delivered,
    CASE
      WHEN regexp_full_match(order_estimated_delivery_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M')
      WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')
    END AS p_estimated,
    CASE
      WHEN contains(upper(trim(ship_mode)), '1ST') OR contains(upper(trim(ship_mode)), 'FIRST') THEN 'First Class'
      WHEN contains(upper(trim(ship_mode)), '2ND') OR contains(upper(trim(ship_mode)), 'SECOND') THEN 'Second Class'
      WHEN contains(upper(trim(ship_mode)), 'STD') OR contains(upper(trim(ship_mode)), 'STANDARD') THEN 'Standard Class'
      WHEN contains(upper(trim(ship_mode)), 'SAME') THEN 'Same Day'
      WHEN trim(ship_mode) = '' THEN 'Unknown'
      ELSE array_to_string(list_transform(string_split(lower(trim(ship_mode)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')
    END AS h_ship_mode
  FROM bronze_orders
),
ord_r AS (
  SELECT *, concat_ws(';',
    CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'null_order_id' END,
    CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'null_customer_id' END,
    CASE WHEN p_purchase IS NULL THEN 'unparseable_order_purchase_date' END,
    CASE WHEN ship_mode IS NULL THEN 'null_ship_mode' END,
    CASE WHEN vendor_id IS NULL OR trim(vendor_id) = '' THEN 'null_vendor_id' END,
    CASE WHEN vendor_id IS NOT NULL AND NOT regexp_full_match(trim(vendor_id), 'VEN[0-9]{2}') THEN 'invalid_vendor_id' END
  ) AS failure_reasons
  FROM ord_h
),
silver_orders AS (
  SELECT order_id, customer_id, vendor_id, h_ship_mode AS ship_mode, order_status,
    p_purchase AS order_purchase_date, coalesce(p_approved, p_purchase) AS order_approved_at,
    p_carrier AS order_delivered_carrier_date, p_delivered AS order_delivered_customer_date,
    p_estimated AS order_estimated_delivery_date,
    p_approved IS NULL AS auto_approved_flag, p_carrier IS NULL AS carrier_delay_flag,
    p_delivered IS NULL AS customer_delay_flag,
    CASE WHEN p_carrier IS NULL THEN 'Not picked' ELSE 'Picked up / in transit' END AS carrier_fulfillment_status,
    CASE WHEN p_delivered IS NULL THEN 'Not delivered' ELSE 'Delivered' END AS customer_delivery_status,
    _source_file_path, _ingest_timestamp AS bronze_ingest_ts
  FROM ord_r WHERE failure_reasons = ''
),
txn_h AS (
  SELECT *,
    TRY_CAST(replace(regexp_replace(trim(sales), '^\$', ''), ',', '') AS DOUBLE) AS h_sales,
    CASE WHEN trim(quantity) IN ('', '?') THEN NULL ELSE TRY_CAST(trim(quantity) AS DOUBLE) END AS h_quantity,
    CASE WHEN trim(discount) IN ('', '?') THEN NULL
         WHEN ends_with(trim(discount), '%') THEN TRY_CAST(regexp_replace(trim(discount), '%$', '') AS DOUBLE) / 100.0
         ELSE TRY_CAST(trim(discount) AS DOUBLE) END AS h_discount,
    TRY_CAST(profit AS DOUBLE) AS h_profit
  FROM bronze_transactions
),
txn_r AS (
  SELECT *, concat_ws(';',
    CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'null_order_id' END,
    CASE WHEN product_id IS NULL OR trim(product_id) = '' THEN 'null_product_id' END,
    CASE WHEN h_sales IS NULL THEN 'unparseable_sales' END,
    CASE WHEN h_quantity IS NULL THEN 'null_quantity' END,
    CASE WHEN payment_type IS NULL THEN 'null_payment_type' END,
    CASE WHEN h_sales < 0 THEN 'negative_sales' END
  ) AS failure_reasons
  FROM txn_h
),
silver_transactions AS (
  SELECT order_id, product_id, h_sales AS sales_amount, h_quantity AS quantity, h_discount AS discount,
    h_profit AS profit, h_profit IS NULL AS profit_missing_flag, payment_type, payment_installments,
    _source_file_path, _ingest_timestamp AS bronze_ingest_ts
  FROM txn_r WHERE failure_reasons = ''
),
ret_h AS (
  SELECT *,
    coalesce(orderid, order_id) AS h_order_id,
    coalesce(reason, return_reason) AS h_reason,
    TRY_CAST(replace(regexp_replace(trim(coalesce(amount, refund_amount)), '^\$', ''), ',', '') AS DOUBLE) AS h_amount,
    trim(coalesce(date_of_return, return_date)) AS h_date_text,
    CASE WHEN upper(trim(coalesce(status, return_status))) IN ('RJCTD', 'REJECTED') THEN 'Rejected'
         WHEN upper(trim(coalesce(status, return_status))) = 'APPROVED' THEN 'Approved'
         WHEN upper(trim(coalesce(status, return_status))) = 'PENDING' THEN 'Pending'
         ELSE array_to_string(list_transform(string_split(lower(trim(coalesce(status, return_status))), ' '), lambda w: upper(w[1]) || w[2:]), ' ')
    END AS h_status
  FROM bronze_returns
),
ret_d AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(h_date_text, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(h_date_text, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(h_date_text, '\d{2}-\d{2}-\d{4}') THEN coalesce(CAST(try_strptime(h_date_text, '%m-%d-%Y') AS DATE), CAST(try_strptime(h_date_text, '%d-%m-%Y') AS DATE))
      WHEN regexp_full_match(h_date_text, '\d{2}/\d{2}/\d{4}') THEN coalesce(CAST(try_strptime(h_date_text, '%d/%m/%Y') AS DATE), CAST(try_strptime(h_date_text, '%m/%d/%Y') AS DATE))
    END AS h_date
  FROM ret_h
),
ret_r AS (
  SELECT *, concat_ws(';',
    CASE WHEN h_order_id IS NULL OR trim(h_order_id) = '' OR h_order_id = '?' THEN 'null_order_id_or_not_valid' END,
    CASE WHEN h_date IS NULL THEN 'unparseable_return_date' END,
    CASE WHEN h_amount IS NULL THEN 'null_refund_amount_or_not_valid' END,
    CASE WHEN h_reason IS NULL OR h_reason = '?' THEN 'null_return_reason_or_not_valid' END,
    CASE WHEN h_status IS NOT NULL AND h_status NOT IN ('Rejected', 'Approved', 'Pending') THEN 'invalid_return_status' END
  ) AS failure_reasons
  FROM ret_d
),
silver_returns AS (
  SELECT h_order_id AS order_id, h_reason AS return_reason, h_amount AS refund_amount, h_date AS return_date,
    h_status AS return_status, _source_file_path, _ingest_timestamp AS bronze_ingest_ts
  FROM ret_r WHERE failure_reasons = ''
),
prod_r AS (
  SELECT *, concat_ws(';',
    CASE WHEN product_id IS NULL OR trim(product_id) = '' THEN 'null_product_id' END,
    CASE WHEN product_name IS NULL OR trim(product_name) = '' THEN 'empty_product_name' END) AS failure_reasons
  FROM bronze_products
),
silver_products AS (
  SELECT product_id, product_name, categories, category, sub_category, brand, unit_price, last_updated,
    _ingest_timestamp, _source_file_path, _ingest_timestamp AS bronze_ingest_ts
  FROM prod_r WHERE failure_reasons = ''
),
vend_r AS (
  SELECT *, concat_ws(';',
    CASE WHEN vendor_id IS NULL OR trim(vendor_id) = '' THEN 'null_vendor_id' END,
    CASE WHEN vendor_name IS NULL OR trim(vendor_name) = '' THEN 'null_vendor_name' END) AS failure_reasons
  FROM bronze_vendors
),
silver_vendors AS (
  SELECT trim(vendor_id) AS vendor_id, trim(vendor_name) AS vendor_name, _source_file_path,
    _ingest_timestamp AS bronze_ingest_ts
  FROM vend_r WHERE failure_reasons = ''
),
cust_keyed AS (
  SELECT customer_id, segment,
    CASE trim(region) WHEN 'East' THEN 1 WHEN 'West' THEN 2 WHEN 'North' THEN 3 WHEN 'South' THEN 4
                      WHEN 'Central' THEN 5 ELSE 99 END AS region_key
  FROM silver_customers
),
fact_sales AS (
  SELECT
    sha256(concat_ws('|', t.order_id, t.product_id,
      CAST(CASE WHEN isnan(t.sales_amount) THEN NULL ELSE t.sales_amount END AS VARCHAR),
      CAST(t.quantity AS VARCHAR), CAST(coalesce(t.profit, 0.0) AS VARCHAR))) AS sales_line_key,
    t.order_id, CAST(o.order_purchase_date AS DATE) AS order_date,
    CAST(strftime(o.order_purchase_date, '%Y%m%d') AS INTEGER) AS date_key,
    strftime(o.order_purchase_date, '%Y-%m') AS year_month,
    o.customer_id, c.segment AS customer_segment, t.product_id, o.vendor_id, c.region_key,
    CASE WHEN isnan(t.sales_amount) THEN NULL ELSE t.sales_amount END AS sales_amount,
    t.quantity, t.profit, t.profit_missing_flag, t.discount AS discount_rate,
    coalesce(CASE WHEN isnan(t.sales_amount) THEN NULL ELSE t.sales_amount END * t.discount, 0.0) AS discount_amount
  FROM silver_transactions t
  JOIN silver_orders o ON t.order_id = o.order_id
  JOIN cust_keyed c ON o.customer_id = c.customer_id
),
fact_return AS (
  SELECT
    sha256(concat_ws('|', r.order_id,
      CAST(CASE WHEN isnan(r.refund_amount) THEN NULL ELSE r.refund_amount END AS VARCHAR),
      CAST(r.return_date AS VARCHAR), r.return_status)) AS return_key,
    r.order_id, r.return_reason,
    CASE WHEN isnan(r.refund_amount) THEN NULL ELSE r.refund_amount END AS refund_amount,
    r.return_date, CAST(strftime(r.return_date, '%Y%m%d') AS INTEGER) AS return_date_key,
    r.return_status, o.vendor_id, o.customer_id, c.region_key
  FROM silver_returns r
  JOIN silver_orders o ON r.order_id = o.order_id
  JOIN cust_keyed c ON o.customer_id = c.customer_id
),
region_names AS (
  SELECT * FROM (VALUES (1, 'East'), (2, 'West'), (3, 'North'), (4, 'South'), (5, 'Central'), (99, 'Other'))
    AS v(region_key, region_name)
),
monthly_revenue_by_region AS (
  SELECT f.year_month, f.region_key, n.region_name,
    CAST(SUM(TRY_CAST(f.sales_amount AS DECIMAL(38, 9))) AS DOUBLE) AS total_sales,
    CAST(SUM(TRY_CAST(f.profit AS DECIMAL(38, 9))) AS DOUBLE) AS total_profit,
    COUNT(DISTINCT f.order_id) AS order_count,
    CAST(SUM(TRY_CAST(f.quantity AS DECIMAL(38, 9))) AS DOUBLE) AS total_quantity
  FROM fact_sales f JOIN region_names n ON f.region_key = n.region_key
  GROUP BY f.year_month, f.region_key, n.region_name
),
product_region_monthly AS (
  SELECT f.year_month, f.region_key, f.product_id, n.region_name,
    CAST(SUM(TRY_CAST(f.sales_amount AS DECIMAL(38, 9))) AS DOUBLE) AS total_sales,
    CAST(SUM(TRY_CAST(f.profit AS DECIMAL(38, 9))) AS DOUBLE) AS total_profit,
    COUNT(DISTINCT f.order_id) AS order_count,
    CAST(SUM(TRY_CAST(f.quantity AS DECIMAL(38, 9))) AS DOUBLE) AS total_quantity
  FROM fact_sales f JOIN region_names n ON f.region_key = n.region_key
  GROUP BY f.year_month, f.region_key, f.product_id, n.region_name
),
customer_return_summary AS (
  SELECT f.customer_id, f.region_key, n.region_name, COUNT(*) AS return_count,
    CAST(SUM(TRY_CAST(f.refund_amount AS DECIMAL(38, 9))) AS DOUBLE) AS total_refund_amount,
    CAST(SUM(TRY_CAST(f.refund_amount AS DECIMAL(38, 9))) / COUNT(f.refund_amount) AS DOUBLE) AS avg_refund_amount
  FROM fact_return f JOIN region_names n ON f.region_key = n.region_key
  GROUP BY f.customer_id, f.region_key, n.region_name
),
dim_vendor AS (
  SELECT trim(vendor_id) AS vendor_id, trim(vendor_name) AS vendor_name FROM silver_vendors
),
vendor_return_rate AS (
  SELECT s.vendor_id, v.vendor_name, s.gross AS vendor_gross_sales, coalesce(r.refunds, 0.0) AS vendor_refunds,
    CASE WHEN s.gross > 0 THEN coalesce(r.refunds, 0.0) / s.gross END AS refund_to_sales_ratio
  FROM (SELECT vendor_id, CAST(SUM(TRY_CAST(sales_amount AS DECIMAL(38, 9))) AS DOUBLE) AS gross
        FROM fact_sales GROUP BY vendor_id) s
  LEFT JOIN (SELECT vendor_id, CAST(SUM(TRY_CAST(refund_amount AS DECIMAL(38, 9))) AS DOUBLE) AS refunds
             FROM fact_return GROUP BY vendor_id) r ON s.vendor_id = r.vendor_id
  LEFT JOIN dim_vendor v ON s.vendor_id = v.vendor_id
),
dim_customer AS (
  SELECT customer_id, customer_email, customer_name, segment AS customer_segment, trim(region) AS region_name,
    CASE trim(region) WHEN 'East' THEN 1 WHEN 'West' THEN 2 WHEN 'North' THEN 3 WHEN 'South' THEN 4
                      WHEN 'Central' THEN 5 ELSE 99 END AS region_key,
    country, city, state, postal_code
  FROM silver_customers
),
match_returns AS (
  SELECT f.order_id, f.customer_id, f.region_key, f.vendor_id, f.return_reason, f.refund_amount, f.return_date,
    f.return_status, c.customer_name, c.customer_email, c.customer_segment, c.region_name,
    f.order_id IN (SELECT order_id FROM fact_sales) AS order_found,
    lower(trim(f.return_status)) AS return_status_norm, lower(trim(f.return_reason)) AS return_reason_norm
  FROM fact_return f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
),
return_profile AS (
  SELECT customer_id, customer_name, customer_email, customer_segment, region_name,
    CAST(COUNT(*) AS INTEGER) AS total_returns,
    floor(CAST(SUM(CAST(coalesce(refund_amount, 0.0) AS DECIMAL(38, 9))) AS DOUBLE) * 100 + 0.5) / 100
      AS total_return_value,
    floor(CAST(SUM(CAST(coalesce(refund_amount, 0.0) AS DECIMAL(38, 9))) AS DOUBLE) / COUNT(*) * 100 + 0.5) / 100
      AS avg_return_value,
    CAST(COUNT(*) FILTER (WHERE return_status_norm = 'rejected') AS INTEGER) AS rejected_returns,
    CAST(COUNT(*) FILTER (WHERE return_status_norm = 'approved') AS INTEGER) AS approved_returns,
    CAST(COUNT(DISTINCT region_key) AS INTEGER) AS distinct_return_regions,
    CAST(COUNT(*) FILTER (WHERE NOT order_found) AS INTEGER) AS unmatched_returns,
    COUNT(*) FILTER (WHERE return_status_norm = 'rejected') / COUNT(*) AS rejected_ratio,
    COUNT(*) FILTER (WHERE NOT order_found) / COUNT(*) AS unmatched_ratio
  FROM match_returns
  GROUP BY customer_id, customer_name, customer_email, customer_segment, region_name
),
top_return_reason AS (
  SELECT customer_id, return_reason_norm AS top_return_reason, cnt AS top_reason_count,
    cnt / total AS top_reason_share
  FROM (
    SELECT customer_id, return_reason_norm, cnt, SUM(cnt) OVER (PARTITION BY customer_id) AS total,
      ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY cnt DESC, return_reason_norm) AS rn
    FROM (SELECT customer_id, return_reason_norm, COUNT(*) AS cnt FROM match_returns GROUP BY ALL)
  ) WHERE rn = 1
),
score_return_risk AS (
  SELECT *, r0_no_matching_order * 25 + r1_high_return_count * 15 + r2_high_total_value * 15
      + r3_high_avg_refund * 10 + r4_high_rejected_ratio * 10 + r5_cross_region * 10 + r6_repeat_reason * 15
      AS anomaly_score,
    concat_ws(';',
      CASE WHEN r0_no_matching_order = 1 THEN 'R0_no_matching_order' END,
      CASE WHEN r1_high_return_count = 1 THEN 'R1_high_return_count' END,
      CASE WHEN r2_high_total_value = 1 THEN 'R2_high_total_return_value' END,
      CASE WHEN r3_high_avg_refund = 1 THEN 'R3_high_avg_refund' END,
      CASE WHEN r4_high_rejected_ratio = 1 THEN 'R4_high_rejected_ratio' END,
      CASE WHEN r5_cross_region = 1 THEN 'R5_cross_region_returns' END,
      CASE WHEN r6_repeat_reason = 1 THEN 'R6_repeated_return_reason' END) AS rules_violated
  FROM (
    SELECT p.*, t.top_return_reason, coalesce(t.top_reason_share, 0.0) AS top_reason_share,
      CAST(p.unmatched_returns >= 1 AS INTEGER) AS r0_no_matching_order,
      CAST(p.total_returns >= 4 AS INTEGER) AS r1_high_return_count,
      CAST(p.total_return_value >= 1000 AS INTEGER) AS r2_high_total_value,
      CAST(p.avg_return_value >= 200 AS INTEGER) AS r3_high_avg_refund,
      CAST(p.rejected_ratio >= 0.5 AND p.total_returns >= 4 AS INTEGER) AS r4_high_rejected_ratio,
      CAST(p.distinct_return_regions >= 3 AS INTEGER) AS r5_cross_region,
      CAST(coalesce(t.top_reason_share, 0.0) >= 0.7 AND p.total_returns >= 5 AS INTEGER) AS r6_repeat_reason
    FROM return_profile p LEFT JOIN top_return_reason t ON p.customer_id IS NOT DISTINCT FROM t.customer_id
  )
),
sales_slice AS (
  SELECT f.order_id, f.customer_id, f.customer_segment, f.product_id, f.vendor_id, f.region_key, n.region_name,
    f.year_month, f.sales_amount, f.quantity, f.profit
  FROM fact_sales f JOIN region_names n ON f.region_key = n.region_key
),
returns_slice AS (
  SELECT f.*, n.region_name FROM fact_return f JOIN region_names n ON f.region_key = n.region_key
),
slow_movers AS (
  SELECT *, sales_pct_rank_low <= 0.20 AS slow_moving_flag FROM (
    SELECT region_name, product_id, region_product_sales, region_product_qty, region_product_orders,
      PERCENT_RANK() OVER (PARTITION BY region_name ORDER BY region_product_sales ASC NULLS FIRST,
                                                             region_product_qty ASC NULLS FIRST) AS sales_pct_rank_low
    FROM (SELECT region_name, product_id, SUM(total_sales) AS region_product_sales,
            SUM(total_quantity) AS region_product_qty, CAST(SUM(order_count) AS BIGINT) AS region_product_orders
          FROM product_region_monthly GROUP BY region_name, product_id))
)
