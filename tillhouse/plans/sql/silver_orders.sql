SELECT *,
       CAST(floor((epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))
                  / 86400) AS INTEGER) AS delivery_delay_days
FROM (
    SELECT order_id,
           customer_id,
           lower(unpadded(order_status)) AS order_status,
           readable_time(order_purchase_timestamp) AS order_purchase_timestamp,
           readable_time(order_approved_at) AS order_approved_at,
           readable_time(order_delivered_carrier_date) AS order_delivered_carrier_date,
           readable_time(order_delivered_customer_date) AS order_delivered_customer_date,
           readable_time(order_estimated_delivery_date) AS order_estimated_delivery_date
    FROM bronze_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
)
