SELECT table_name, stored_rows, stored_rows AS distinct_keys, referenced_rows
FROM (VALUES
    ('dim_date', (SELECT count(*) FROM dim_date),
     (SELECT count(DISTINCT order_date_key) FROM fact_items)),
    ('dim_customers', (SELECT count(*) FROM customer_members),
     (SELECT count(DISTINCT customer_id) FROM fact_items)),
    ('dim_products', (SELECT count(*) FROM product_members),
     (SELECT count(DISTINCT product_id) FROM fact_items)),
    ('dim_sellers', (SELECT count(*) FROM seller_members),
     (SELECT count(DISTINCT seller_id) FROM fact_items)),
    ('fact_order_items', (SELECT count(*) FROM fact_items), NULL)
) AS counts(table_name, stored_rows, referenced_rows)
