WITH watermark AS (
    SELECT max(readable_time(order_purchase_timestamp)) AS latest FROM raw_orders
), versions AS (
    SELECT *, false AS revised FROM silver_orders
    UNION ALL
    SELECT *, true FROM silver_orders(raw_orders := revised_order_lines)
), kept AS (
    SELECT *
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY order_id, revised
        ORDER BY order_status DESC NULLS LAST, delivery_delay_days DESC NULLS LAST) = 1
)
SELECT order_id,
       a.order_status AS old_status,
       b.order_status AS new_status,
       a.delivery_delay_days AS old_delay_days,
       b.delivery_delay_days AS new_delay_days
FROM kept AS a
JOIN kept AS b USING (order_id)
WHERE NOT a.revised AND b.revised
  AND (old_status, old_delay_days) IS DISTINCT FROM (new_status, new_delay_days)
  AND (SELECT latest FROM watermark) IS NOT NULL
  AND order_id NOT IN (
      SELECT order_id FROM versions
      WHERE revised AND order_purchase_timestamp > (SELECT latest FROM watermark))
