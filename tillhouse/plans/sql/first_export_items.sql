SELECT * FROM raw_order_items WHERE export_no <= 1
