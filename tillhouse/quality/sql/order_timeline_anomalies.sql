SELECT order_id, kind, count(*) AS line_count
FROM (
    SELECT order_id,
           order_approved_at < order_purchase_timestamp AS approved_before_purchase,
           order_delivered_carrier_date < order_purchase_timestamp AS shipped_before_purchase,
           order_delivered_customer_date < order_purchase_timestamp AS delivered_before_purchase,
           order_delivered_customer_date < order_delivered_carrier_date AS delivered_before_shipped,
           order_estimated_delivery_date < date_trunc('day', order_purchase_timestamp)
               AS due_before_purchase,
           order_status = 'delivered' AND order_delivered_customer_date IS NULL AS delivery_undated,
           order_status IN ('created', 'processing', 'shipped')
               AND order_delivered_customer_date IS NOT NULL AS status_behind_delivery
    FROM silver_orders
)
UNPIVOT (applies FOR kind IN (* EXCLUDE (order_id)))
WHERE applies
GROUP BY order_id, kind
