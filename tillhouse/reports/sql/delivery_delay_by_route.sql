SELECT seller_state,
       customer_state,
       count(*) AS order_count,
       count(*) FILTER (delivery_delay_days > 0) AS late_orders,
       late_orders / order_count AS late_share,
       avg(delivery_delay_days) AS mean_delay_days,
       median(delivery_delay_days) AS median_delay_days,
       max(delivery_delay_days) AS max_delay_days
FROM (SELECT DISTINCT seller_state, customer_state, order_id, delivery_delay_days FROM sales)
WHERE delivery_delay_days IS NOT NULL
GROUP BY seller_state, customer_state
