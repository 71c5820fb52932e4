-- The fact with its revenue and the attributes of its four dimensions.
SELECT f.*,
       CAST(price + freight_value AS DECIMAL(18, 2)) AS revenue,
       d.* EXCLUDE (date_key),
       CAST(date_trunc('month', full_date) AS DATE) AS month_start,
       c.city AS customer_city,
       c.state AS customer_state,
       p.* EXCLUDE (product_id),
       s.city AS seller_city,
       s.state AS seller_state
FROM fact_items AS f
JOIN dim_date AS d ON date_key = order_date_key
JOIN customer_members AS c USING (customer_id)
JOIN product_members AS p USING (product_id)
JOIN seller_members AS s USING (seller_id)
