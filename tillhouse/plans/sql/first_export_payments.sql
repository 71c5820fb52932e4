SELECT * FROM raw_payments WHERE export_no <= 1
