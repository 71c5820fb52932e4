SELECT CASE grouping(customer_state, customer_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all'
       END AS "level",
       customer_state AS state,
       customer_city AS city,
       count(*) AS item_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS revenue
FROM sales
GROUP BY ROLLUP (customer_state, customer_city)
