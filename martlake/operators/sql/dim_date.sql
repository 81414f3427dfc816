-- over: retail_layers
SELECT d AS calendar_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, strftime(d, '%Y-%m') AS year_month FROM (SELECT CAST(order_purchase_date AS DATE) AS d FROM silver_orders UNION SELECT return_date FROM silver_returns) WHERE d IS NOT NULL
