SELECT * FROM raw_orders WHERE export_no <= 1
