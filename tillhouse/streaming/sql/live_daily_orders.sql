SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       order_status,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (delivery_delay_days > 0) AS delayed_orders
FROM silver_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY purchase_date, order_status
