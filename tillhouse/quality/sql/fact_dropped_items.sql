SELECT order_id,
       order_item_id,
       CASE WHEN order_item_id IS NULL THEN 'no_item_number'
            WHEN order_id NOT IN (SELECT order_id FROM silver_orders) THEN 'no_order'
            WHEN product_id NOT IN (SELECT product_id FROM product_members) THEN 'no_product'
            WHEN seller_id IS NULL
              OR seller_id NOT IN (SELECT seller_id FROM seller_members) THEN 'no_seller'
            WHEN order_id IN (SELECT order_id FROM silver_orders
                              JOIN customer_members USING (customer_id)) THEN 'bad_date'
            WHEN order_id IN (SELECT order_id FROM silver_orders
                              JOIN account_owners USING (customer_id)) THEN 'superseded_customer'
            ELSE 'no_customer'
       END AS reason,
       CAST(price + freight_value AS DECIMAL(18, 2)) AS lost_revenue
FROM silver_order_items
ANTI JOIN fact_items USING (order_id, order_item_id)
