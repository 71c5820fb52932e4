SELECT check_name, observed, 'eq' AS comparison, CAST(0 AS BIGINT) AS threshold,
       observed = 0 AS passed
FROM (VALUES
    ('silver_orders: no null order_id', (SELECT count(*) - count(order_id) FROM silver_orders)),
    ('silver_orders: no null customer_id',
     (SELECT count(*) - count(customer_id) FROM silver_orders)),
    ('silver_order_items: no negative price',
     (SELECT count(*) FILTER (price < 0) FROM silver_order_items)),
    ('silver_order_items: no null order_id',
     (SELECT count(*) - count(order_id) FROM silver_order_items)),
    ('silver_customers: no null customer_id',
     (SELECT count(*) - count(customer_id) FROM silver_customers)),
    ('silver_products: no null product_id',
     (SELECT count(*) - count(product_id) FROM silver_products)),
    ('silver_payments: no negative payment_value',
     (SELECT count(*) FILTER (payment_value < 0) FROM silver_payments)),
    ('silver_payments: one row per order_id',
     (SELECT count(DISTINCT order_id)
      FROM (SELECT order_id FROM silver_payments QUALIFY count(*) OVER (PARTITION BY order_id) > 1)))
) AS checks(check_name, observed)
