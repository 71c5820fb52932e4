SELECT "year" AS order_year,
       count(*) AS item_count,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue,
       min(order_date_key) AS first_date_key,
       max(order_date_key) AS last_date_key,
       "year" = max("year") OVER () AS rewritten
FROM sales
GROUP BY "year"
