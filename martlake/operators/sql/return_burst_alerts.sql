-- over: retail_layers
SELECT a.customer_id, a.return_date, count(DISTINCT b.order_id) AS orders_returned, min(b.return_date) AS window_start
FROM (SELECT DISTINCT customer_id, return_date FROM fact_return) a
JOIN fact_return b ON b.customer_id = a.customer_id AND b.return_date BETWEEN a.return_date - 89 AND a.return_date
GROUP BY ALL HAVING orders_returned >= 4
