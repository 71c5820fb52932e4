-- Every combination of an item and an order version whose three members exist.
SELECT order_id,
       order_item_id,
       customer_id,
       product_id,
       seller_id,
       CAST(strftime(order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS order_date_key,
       price,
       freight_value,
       CAST(coalesce(payment_value, 0) AS DECIMAL(18, 2)) AS payment_value,
       order_status,
       delivery_delay_days
FROM silver_order_items
JOIN silver_orders USING (order_id)
LEFT JOIN silver_payments USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM customer_members)
  AND product_id IN (SELECT product_id FROM product_members)
  AND seller_id IN (SELECT seller_id FROM seller_members)
