SELECT *
FROM (
    SELECT *,
           (SELECT watermark_value FROM watermark_last_success WHERE table_name = 'bronze_orders')
               AS watermark_used
    FROM bronze_orders
)
WHERE watermark_used IS NULL OR readable_time(order_purchase_timestamp) > watermark_used
