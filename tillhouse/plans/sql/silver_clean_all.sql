SELECT *
FROM (VALUES
    ('silver_orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM silver_orders)),
    ('silver_order_items', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM silver_order_items)),
    ('silver_customers', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM silver_customers)),
    ('silver_products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM silver_products)),
    ('silver_payments', (SELECT count(*) FROM raw_payments), (SELECT count(*) FROM silver_payments)),
    ('silver_sellers', (SELECT count(*) FROM raw_sellers), (SELECT count(*) FROM silver_sellers))
) AS counts(table_name, rows_in, rows_out)
