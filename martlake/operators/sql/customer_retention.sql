-- over: retail_layers
, sales AS (SELECT customer_id, CAST(year_month || '-01' AS DATE) AS month, sales_amount FROM fact_sales),
won AS (SELECT customer_id, min(month) AS cohort FROM sales GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM won GROUP BY 1),
months AS (
  SELECT cohort, cohort_size, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM sales), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sizes
)
SELECT strftime(m.cohort, '%Y-%m') AS cohort, date_diff('month', m.cohort, m.month) AS months_since, cohort_size,
  count(DISTINCT s.customer_id) AS active_customers, count(DISTINCT s.customer_id) / cohort_size AS retention,
  coalesce(sum(s.sales_amount), 0.0) AS total_sales
FROM months m LEFT JOIN (SELECT * FROM sales JOIN won USING (customer_id)) s ON s.cohort = m.cohort AND s.month = m.month
GROUP BY m.cohort, m.month, cohort_size
