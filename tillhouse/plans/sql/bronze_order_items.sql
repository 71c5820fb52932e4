SELECT cell(order_id) AS order_id,
       order_item_id,
       cell(product_id) AS product_id,
       cell(seller_id) AS seller_id,
       cell(shipping_limit_date) AS shipping_limit_date,
       cell(price) AS price,
       cell(freight_value) AS freight_value,
       export_no
FROM raw_order_items
