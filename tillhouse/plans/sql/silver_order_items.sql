SELECT order_id,
       order_item_id,
       product_id,
       seller_id,
       readable_time(shipping_limit_date) AS shipping_limit_date,
       CAST(coalesce(readable_number(price), 0) AS DECIMAL(10, 2)) AS price,
       CAST(coalesce(readable_number(freight_value), 0) AS DECIMAL(10, 2)) AS freight_value
FROM bronze_order_items AS i
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  AND (readable_number(i.price) IS NULL OR TRY_CAST(i.price AS DOUBLE) >= 0)
