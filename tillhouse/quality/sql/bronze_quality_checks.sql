SELECT check_name, observed, comparison, CAST(0 AS BIGINT) AS threshold,
       if(comparison = 'gt', observed > 0, observed = 0) AS passed
FROM (VALUES
    ('bronze_orders: has rows', 'gt', (SELECT count(*) FROM bronze_orders)),
    ('bronze_payments: has rows', 'gt', (SELECT count(*) FROM bronze_payments)),
    ('bronze_orders: no null order_id', 'eq',
     (SELECT count(*) - count(order_id) FROM bronze_orders)),
    ('bronze_orders: no null customer_id', 'eq',
     (SELECT count(*) - count(customer_id) FROM bronze_orders)),
    ('bronze_customers: no null customer_id', 'eq',
     (SELECT count(*) - count(customer_id) FROM bronze_customers)),
    ('bronze_products: no null product_id', 'eq',
     (SELECT count(*) - count(product_id) FROM bronze_products)),
    ('bronze_order_items: no negative price', 'eq',
     (SELECT count(readable_number(price)) FROM bronze_order_items
      WHERE TRY_CAST(price AS DOUBLE) < 0)),
    ('bronze_payments: no negative payment_value', 'eq',
     (SELECT count(readable_number(payment_value)) FROM bronze_payments
      WHERE TRY_CAST(payment_value AS DOUBLE) < 0)),
    ('bronze_orders: one row per order_id', 'eq',
     (SELECT count(DISTINCT order_id)
      FROM (SELECT order_id FROM bronze_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1)))
) AS checks(check_name, comparison, observed)
