-- over: retail_layers
SELECT customer_id, coalesce(shelf, 'unknown') AS category, COUNT(DISTINCT order_id) AS return_count, COUNT(*) AS item_count,
  coalesce(SUM(CASE WHEN NOT isnan(refund_amount) THEN refund_amount END), 0.0) AS refund_total, COUNT(DISTINCT order_id) >= 2 AS is_repeat
FROM return_items
JOIN (SELECT order_id, customer_id FROM silver_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY bronze_ingest_ts DESC, customer_id) = 1) USING (order_id)
LEFT JOIN (SELECT product_id, coalesce(nullif(trim(split_part(coalesce(categories, category, sub_category), '|', 1)), ''), 'unknown') AS shelf FROM silver_products
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY bronze_ingest_ts DESC, shelf) = 1) USING (product_id)
GROUP BY ALL
