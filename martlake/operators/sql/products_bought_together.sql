-- over: retail_layers
, items AS (SELECT DISTINCT order_id, product_id FROM silver_transactions),
sizes AS (SELECT product_id, count(*) AS n FROM items GROUP BY ALL),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
  FROM items a JOIN items b USING (order_id) WHERE a.product_id <> b.product_id GROUP BY ALL)
SELECT p.product_id, CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY orders_together DESC, c.n, companion_id) AS INTEGER) AS rank,
  companion_id, orders_together, orders_together / s.n AS confidence,
  orders_together / s.n / (c.n / (SELECT count(DISTINCT order_id) FROM items)) AS lift
FROM pairs p JOIN sizes s ON s.product_id = p.product_id JOIN sizes c ON c.product_id = companion_id
QUALIFY rank <= 5
