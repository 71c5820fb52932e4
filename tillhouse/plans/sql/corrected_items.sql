SELECT * FROM raw_order_items ANTI JOIN revised_order_items USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_reason, seller_note) REPLACE (whole_number(order_item_id) AS order_item_id)
FROM revised_order_items
