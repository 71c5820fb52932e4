SELECT order_status,
       count(*) AS item_count,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue,
       CAST(sum(payment_value) FILTER (nth = 1) AS DECIMAL(18, 2)) AS paid,
       CAST(sum(revenue) AS DOUBLE) / order_count AS mean_order_value
FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS nth FROM sales)
GROUP BY order_status
