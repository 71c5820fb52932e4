-- Each item gets the step in its order's running share, cut to whole cents.
WITH weighed AS (
    SELECT *, CAST(greatest(price + freight_value, 0) * 100 AS HUGEINT) AS cents FROM fact_items
), weights AS (
    SELECT *, if(sum(cents) OVER (PARTITION BY order_id) = 0, 1, cents) AS weight FROM weighed
), running AS (
    SELECT *,
           CAST(CAST(payment_value AS DECIMAL(30, 2)) * 100 AS HUGEINT) AS paid,
           sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id) AS through,
           sum(weight) OVER (PARTITION BY order_id) AS overall
    FROM weights
)
SELECT order_id,
       order_item_id,
       product_id,
       seller_id,
       order_date_key,
       CAST(price + freight_value AS DECIMAL(18, 2)) AS revenue,
       payment_value AS order_paid,
       CAST(CAST(paid * through // overall - paid * (through - weight) // overall AS BIGINT) * 0.01
            AS DECIMAL(18, 2)) AS allocated
FROM running
