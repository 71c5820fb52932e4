WITH orphans(relation, missing_key) AS (
    SELECT 'item_order', order_id
    FROM bronze_order_items ANTI JOIN bronze_orders USING (order_id)
    UNION ALL
    SELECT 'item_product', product_id
    FROM bronze_order_items ANTI JOIN bronze_products USING (product_id)
    UNION ALL
    SELECT 'item_seller', seller_id
    FROM bronze_order_items ANTI JOIN bronze_sellers USING (seller_id)
    UNION ALL
    SELECT 'payment_order', order_id
    FROM bronze_payments ANTI JOIN bronze_orders USING (order_id)
    UNION ALL
    SELECT 'order_customer', customer_id
    FROM bronze_orders ANTI JOIN bronze_customers USING (customer_id)
    UNION ALL
    SELECT 'product_category', product_category_name
    FROM bronze_products ANTI JOIN bronze_category_translation USING (product_category_name)
)
SELECT relation, missing_key, count(*) AS child_rows
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY relation, missing_key
