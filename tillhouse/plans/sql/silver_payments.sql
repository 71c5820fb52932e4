WITH lines AS (
    SELECT order_id,
           payment_type,
           count(*) OVER (PARTITION BY order_id, payment_type) AS lines_of_type,
           sum(coalesce(readable_number(payment_value), 0)) OVER (PARTITION BY order_id) AS paid
    FROM bronze_payments
    WHERE order_id IS NOT NULL
)
SELECT order_id, payment_type, CAST(paid AS DECIMAL(18, 2)) AS payment_value
FROM lines
WHERE payment_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lines_of_type DESC, payment_type) = 1
