SELECT order_id, order_item_id, order_status, delivery_delay_days, revenue,
       full_date, "year", "quarter", "week", is_weekend,
       customer_id, customer_city, customer_state,
       product_id, category_english, weight_g,
       seller_id, seller_city, seller_state
FROM sales
