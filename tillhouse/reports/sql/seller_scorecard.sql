SELECT seller_id,
       seller_state AS state,
       count(*) AS item_count,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue,
       count(DISTINCT order_id) FILTER (delivery_delay_days IS NOT NULL) AS delivered_orders,
       count(DISTINCT order_id) FILTER (delivery_delay_days > 0) AS late_orders,
       avg(delivery_delay_days) FILTER (nth = 1) AS mean_delay_days,
       rank() OVER (PARTITION BY seller_state ORDER BY sum(revenue) DESC) AS state_rank
FROM (SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) AS nth FROM sales)
GROUP BY seller_id, seller_state
