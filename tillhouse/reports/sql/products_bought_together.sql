WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS popularity
    FROM (SELECT DISTINCT order_id, product_id FROM fact_items)
)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(*) AS pair_orders,
       a.popularity AS orders_a,
       b.popularity AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets)
           / (a.popularity * b.popularity) AS lift
FROM baskets AS a
JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 2
