SELECT order_id,
       min(order_purchase_timestamp) AS placed,
       min(order_approved_at) AS approved,
       min(order_delivered_carrier_date) AS shipped,
       min(order_delivered_customer_date) AS delivered,
       bool_or(delivery_delay_days > 0) AS was_late
FROM silver_orders
GROUP BY order_id
