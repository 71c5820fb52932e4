SELECT *,
       customer_id NOT IN (SELECT customer_id FROM customer_members) AS late_customer,
       product_id NOT IN (SELECT product_id FROM product_members) AS late_product,
       seller_id NOT IN (SELECT seller_id FROM seller_members) AS late_seller
FROM fact_items(customer_members := customer_changes,
                product_members := product_changes,
                seller_members := seller_changes)
ANTI JOIN fact_items USING (order_id, order_item_id)
