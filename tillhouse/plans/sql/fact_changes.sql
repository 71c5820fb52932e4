-- The fact after loading the first export and then everything, without surrogate keys.
WITH first_load AS (
    SELECT *
    FROM fact_items(raw_orders := first_export_orders,
                    raw_order_items := first_export_items,
                    raw_payments := first_export_payments)
), second_load AS (
    SELECT * FROM fact_items(raw_orders := orders_with_revisions)
)
SELECT *, 'unchanged' AS outcome
FROM first_load ANTI JOIN second_load USING (order_id, order_item_id)
UNION ALL
SELECT *, 'inserted'
FROM second_load ANTI JOIN first_load USING (order_id, order_item_id)
UNION ALL
SELECT a.* REPLACE (b.payment_value AS payment_value,
                    b.order_status AS order_status,
                    b.delivery_delay_days AS delivery_delay_days),
       if((a.payment_value, a.order_status, a.delivery_delay_days)
          IS DISTINCT FROM (b.payment_value, b.order_status, b.delivery_delay_days),
          'updated', 'unchanged')
FROM first_load AS a
JOIN second_load AS b USING (order_id, order_item_id)
