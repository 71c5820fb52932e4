SELECT * FROM revised_order_lines
UNION ALL
SELECT * FROM raw_orders ANTI JOIN revised_orders USING (order_id)
