-- Three loads of the growing order file, each appending the lines that no earlier one has stored.
WITH lines AS (
    SELECT *, least(greatest(export_no, 1), 3) AS load_no FROM bronze_orders
), stored AS (
    SELECT *
    FROM lines
    QUALIFY load_no = min(load_no) OVER (
        PARTITION BY order_id, customer_id, order_status, order_purchase_timestamp,
                     order_approved_at, order_delivered_carrier_date,
                     order_delivered_customer_date, order_estimated_delivery_date)
)
SELECT *, max(readable_time(order_purchase_timestamp)) OVER (ORDER BY load_no) AS watermark_after
FROM stored
