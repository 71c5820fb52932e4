-- What three incremental loads of the growing order file append, played through one by one.
WITH lines AS (
    SELECT *, readable_time(order_purchase_timestamp) AS purchased_at FROM bronze_orders
), after_first AS (
    SELECT *, 1 AS load_no FROM lines WHERE export_no <= 1
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT *, 2 FROM lines
    WHERE export_no <= 2
      AND ((SELECT max(purchased_at) FROM after_first) IS NULL
           OR purchased_at > (SELECT max(purchased_at) FROM after_first))
)
SELECT * FROM after_second
UNION ALL
SELECT *, 3 FROM lines
WHERE (SELECT max(purchased_at) FROM after_second) IS NULL
   OR purchased_at > (SELECT max(purchased_at) FROM after_second)
