-- over: retail_layers
, known AS (SELECT customer_id, count(*) AS n FROM silver_customers GROUP BY ALL),
matches AS (SELECT order_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS n FROM silver_orders LEFT JOIN known USING (customer_id) GROUP BY ALL),
traced AS (
  SELECT t._source_file_path, CASE WHEN isnan(h_sales) THEN NULL ELSE h_sales END AS sales,
    CASE WHEN t.failure_reasons = '' THEN coalesce(m.n, 0) ELSE 0 END AS n,
    CASE WHEN t.failure_reasons <> '' THEN 'line_rejected'
         WHEN m.order_id IS NULL AND t.order_id IN (SELECT order_id FROM ord_r WHERE failure_reasons <> '' AND order_id IS NOT NULL) THEN 'order_rejected'
         WHEN m.order_id IS NULL THEN 'order_missing'
         WHEN m.n > 0 THEN 'reported'
         WHEN t.order_id IN (SELECT o.order_id FROM silver_orders o JOIN cust_r c ON c.h_id = o.customer_id WHERE c.failure_reasons <> '') THEN 'customer_rejected'
         ELSE 'customer_missing' END AS outcome
  FROM txn_r t LEFT JOIN matches m ON m.order_id = t.order_id)
SELECT _source_file_path, outcome, count(*) AS lines, coalesce(sum(sales), 0) AS sales_amount,
  CAST(sum(n) AS BIGINT) AS fact_rows, coalesce(sum(CASE WHEN n > 0 THEN sales * n ELSE 0 END), 0) AS fact_sales_amount
FROM traced GROUP BY ALL
