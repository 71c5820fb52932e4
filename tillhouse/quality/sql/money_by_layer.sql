WITH sums(measure, row_count, amount) AS (
    SELECT 'raw_payments', count(*), sum(readable_number(payment_value)) FROM bronze_payments
    UNION ALL
    SELECT 'silver_payments', count(*), sum(payment_value) FROM silver_payments
    UNION ALL
    SELECT 'fact_payments_per_order', count(*), sum(payment_value)
    FROM (SELECT DISTINCT order_id, payment_value FROM fact_items)
    UNION ALL
    SELECT 'fact_payments_per_item', count(*), sum(payment_value) FROM fact_items
    UNION ALL
    SELECT 'silver_items', count(*), sum(price + freight_value) FROM silver_order_items
    UNION ALL
    SELECT 'fact_items', count(*), sum(price + freight_value) FROM fact_items
)
SELECT measure, row_count, CAST(coalesce(amount, 0) AS DECIMAL(18, 2)) AS amount
FROM sums
