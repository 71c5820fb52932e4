SELECT category_english,
       count(*) AS item_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue,
       CAST(sum(freight_value) AS DECIMAL(18, 2)) AS freight,
       CAST(sum(revenue) AS DOUBLE) / (SELECT CAST(nullif(sum(revenue), 0) AS DOUBLE) FROM sales)
           AS revenue_share
FROM sales
GROUP BY category_english
