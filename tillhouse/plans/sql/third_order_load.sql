SELECT * FROM order_loads WHERE load_no = 3
