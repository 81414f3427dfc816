-- over: retail_layers
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month, ship_mode, COUNT(*) AS orders, COUNT(*) FILTER (WHERE NOT carrier_delay_flag) AS picked_up, COUNT(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS delivered, COUNT(*) FILTER (WHERE auto_approved_flag) AS auto_approved, COUNT(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date <= order_estimated_delivery_date) AS delivered_on_time, floor(AVG(CASE WHEN order_delivered_customer_date IS NOT NULL THEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_date)) / 86400e6 END) * 100 + 0.5) / 100 AS avg_days_to_deliver FROM (SELECT * FROM silver_orders QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY bronze_ingest_ts DESC, coalesce(order_status, '') DESC, coalesce(epoch_us(order_delivered_customer_date), -1) DESC, coalesce(epoch_us(order_delivered_carrier_date), -1) DESC, coalesce(epoch_us(order_approved_at), -1) DESC, coalesce(epoch_us(order_estimated_delivery_date), -1) DESC, coalesce(ship_mode, '') DESC, coalesce(vendor_id, '') DESC, coalesce(customer_id, '') DESC, coalesce(_source_file_path, '') DESC) = 1) GROUP BY ALL
