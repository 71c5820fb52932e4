WITH shipments AS (
    SELECT order_id, seller_id, max(shipping_limit_date) AS deadline
    FROM silver_order_items
    WHERE seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL
    GROUP BY order_id, seller_id
)
SELECT seller_id,
       count(*) AS shipments,
       count(*) FILTER (shipped > deadline) AS overdue_shipments,
       avg(epoch(shipped - deadline)) FILTER (shipped > deadline) / 3600 AS mean_hours_overdue,
       count(*) FILTER (was_late) AS late_deliveries,
       count(*) FILTER (was_late AND shipped > deadline) AS late_after_overdue
FROM shipments
JOIN order_milestones USING (order_id)
WHERE shipped IS NOT NULL
GROUP BY seller_id
