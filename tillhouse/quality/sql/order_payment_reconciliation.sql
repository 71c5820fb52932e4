SELECT order_id,
       count(price) AS item_count,
       CAST(sum(price + freight_value) AS DECIMAL(18, 2)) AS billed,
       max(payment_value) AS paid,
       CAST(coalesce(paid, 0) - coalesce(billed, 0) AS DECIMAL(18, 2)) AS difference,
       CASE WHEN billed IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'no_payment'
            WHEN difference = 0 THEN 'balanced'
            WHEN difference > 0 THEN 'overpaid'
            ELSE 'underpaid'
       END AS verdict
FROM silver_order_items
FULL JOIN silver_payments USING (order_id)
GROUP BY order_id
