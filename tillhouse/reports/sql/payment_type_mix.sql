SELECT month_start,
       payment_type,
       count(*) AS order_count,
       CAST(coalesce(sum(payment_value), 0) AS DECIMAL(18, 2)) AS paid,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS order_share
FROM (SELECT DISTINCT order_id, month_start FROM sales)
LEFT JOIN silver_payments USING (order_id)
GROUP BY month_start, payment_type
