-- The loaded fact against one matched afresh from the corrected orders and items.
SELECT order_id,
       order_item_id,
       a.order_date_key,
       b.order_date_key AS fresh_date_key,
       if(b.order_id IS NULL, 'unmatched', 'changed') AS reason,
       nullif(concat_ws(', ',
                        if(a.customer_id <> b.customer_id, 'customer_key', NULL),
                        if(a.product_id <> b.product_id, 'product_key', NULL),
                        if(a.seller_id <> b.seller_id, 'seller_key', NULL),
                        if(a.order_date_key <> b.order_date_key, 'order_date_key', NULL),
                        if(a.price <> b.price, 'price', NULL),
                        if(a.freight_value <> b.freight_value, 'freight_value', NULL)),
              '') AS changed_columns,
       CAST(a.price + a.freight_value AS DECIMAL(18, 2)) AS stored_revenue,
       CAST(b.price + b.freight_value AS DECIMAL(18, 2)) AS fresh_revenue
FROM fact_items AS a
LEFT JOIN corrected_fact_items AS b USING (order_id, order_item_id)
WHERE reason = 'unmatched' OR changed_columns IS NOT NULL
