SELECT CAST(date_trunc('month', placed) AS DATE) AS month_start,
       count(*) AS placed_orders,
       count(approved) AS approved_orders,
       count(shipped) AS shipped_orders,
       count(delivered) AS delivered_orders,
       avg(epoch(approved - placed)) FILTER (approved >= placed) / 3600 AS hours_to_approved,
       avg(epoch(shipped - approved)) FILTER (shipped >= approved) / 3600 AS hours_to_shipped,
       avg(epoch(delivered - shipped)) FILTER (delivered >= shipped) / 3600 AS hours_to_delivered
FROM order_milestones
WHERE placed IS NOT NULL
GROUP BY month_start
