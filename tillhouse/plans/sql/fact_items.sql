-- The fact with natural ids in place of surrogate keys.
SELECT *
FROM item_matches
WHERE order_item_id IS NOT NULL AND order_date_key BETWEEN 20000101 AND 20301231
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY customer_id DESC, order_date_key DESC, order_status DESC NULLS LAST,
             delivery_delay_days DESC NULLS LAST, product_id DESC, seller_id DESC, price DESC,
             freight_value DESC) = 1
