SELECT DISTINCT * FROM silver_orders
