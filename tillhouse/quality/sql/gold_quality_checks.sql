SELECT check_name, observed, comparison, CAST(0 AS BIGINT) AS threshold,
       if(comparison = 'gt', observed > 0, observed = 0) AS passed
FROM (VALUES
    ('fact_order_items: has rows', 'gt', (SELECT count(*) FROM fact_items)),
    ('dim_customers: has rows', 'gt', (SELECT count(*) FROM customer_members)),
    ('dim_products: has rows', 'gt', (SELECT count(*) FROM product_members)),
    ('dim_date: has rows', 'gt', (SELECT count(*) FROM dim_date)),
    ('fact: no orphan customer_key', 'eq',
     (SELECT count(*) FROM fact_items ANTI JOIN customer_members USING (customer_id))),
    ('fact: no orphan product_key', 'eq',
     (SELECT count(*) FROM fact_items ANTI JOIN product_members USING (product_id))),
    ('fact: no duplicate order_item rows', 'eq',
     (SELECT count(DISTINCT item)
      FROM (SELECT (order_id, order_item_id) AS item FROM fact_items
            QUALIFY count(*) OVER (PARTITION BY item) > 1)))
) AS checks(check_name, comparison, observed)
