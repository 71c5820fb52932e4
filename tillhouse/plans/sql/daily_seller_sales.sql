SELECT order_date_key,
       seller_id,
       count(*) AS item_count,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(price + freight_value) AS DECIMAL(18, 2)) AS revenue,
       count(DISTINCT order_id) FILTER (delivery_delay_days > 0) AS late_orders
FROM fact_changes
GROUP BY order_date_key, seller_id
