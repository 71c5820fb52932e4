SELECT *
FROM silver_payments
JOIN (SELECT order_id, count(*) AS payment_lines FROM bronze_payments GROUP BY order_id)
USING (order_id)
