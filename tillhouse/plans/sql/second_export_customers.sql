SELECT * FROM raw_customers WHERE export_no <= 2
