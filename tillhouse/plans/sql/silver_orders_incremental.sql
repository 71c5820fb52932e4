-- The lines that each of three incremental loads appends to Bronze, cleaned.
SELECT *, 1 AS load_no FROM silver_orders(bronze_orders := first_order_load)
UNION ALL
SELECT *, 2 FROM silver_orders(bronze_orders := second_order_load)
UNION ALL
SELECT *, 3 FROM silver_orders(bronze_orders := third_order_load)
