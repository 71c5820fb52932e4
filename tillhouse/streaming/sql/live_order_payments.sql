WITH placed AS (
    SELECT order_id, min(order_purchase_timestamp) AS purchased_at
    FROM silver_orders
    GROUP BY order_id
), received AS (
    SELECT order_id, count(*) AS lines, sum(readable_number(payment_value)) AS amount
    FROM bronze_payments
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id,
       purchased_at,
       coalesce(lines, 0) AS payment_lines,
       CAST(coalesce(amount, 0) AS DECIMAL(18, 2)) AS paid,
       CASE WHEN placed.order_id IS NULL THEN 'no_order'
            WHEN received.order_id IS NULL THEN 'unpaid'
            ELSE 'matched'
       END AS match_state
FROM placed
FULL JOIN received USING (order_id)
