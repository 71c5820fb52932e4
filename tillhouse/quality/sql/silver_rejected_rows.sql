WITH sizes(source_table, lines, keyed, kept, further_reason) AS (
    SELECT 'raw_orders', count(*), count(order_id || customer_id), NULL, NULL
    FROM bronze_orders
    UNION ALL
    SELECT 'raw_order_items', count(*), count(order_id || product_id),
           (SELECT count(*) FROM silver_order_items), 'negative_price'
    FROM bronze_order_items
    UNION ALL
    SELECT 'raw_customers', count(*), count(customer_id || customer_unique_id),
           (SELECT count(*) FROM silver_customers), 'superseded'
    FROM bronze_customers
    UNION ALL
    SELECT 'raw_products', count(*), count(product_id), NULL, NULL
    FROM bronze_products
    UNION ALL
    SELECT 'raw_payments', count(*), count(order_id),
           (SELECT count(*) FROM bronze_payments SEMI JOIN silver_payments USING (order_id)),
           'untyped_order'
    FROM bronze_payments
    UNION ALL
    SELECT 'raw_sellers', count(*), count(seller_id), count(DISTINCT seller_id), 'superseded'
    FROM bronze_sellers
)
SELECT source_table, 'missing_key' AS reason, lines - keyed AS rejected_rows FROM sizes
UNION ALL
SELECT source_table, further_reason, keyed - kept FROM sizes WHERE further_reason IS NOT NULL
