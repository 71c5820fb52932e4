SELECT customer_unique_id,
       count(*) AS item_count,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue,
       CAST(sum(payment_value) FILTER (nth = 1) AS DECIMAL(18, 2)) AS paid,
       min(full_date) AS first_order_date,
       max(full_date) AS last_order_date,
       CAST(max(max(full_date)) OVER () - max(full_date) AS INTEGER) AS recency_days
FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS nth FROM person_sales)
GROUP BY customer_unique_id
