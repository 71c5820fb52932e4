SELECT order_date_key,
       product_id,
       count(*) AS item_count,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue,
       CAST(sum(sum(revenue)) OVER history AS DECIMAL(18, 2)) AS running_revenue,
       CAST(full_date - lag(full_date) OVER history AS INTEGER) AS days_since_previous
FROM sales
GROUP BY order_date_key, full_date, product_id
WINDOW history AS (PARTITION BY product_id ORDER BY full_date)
