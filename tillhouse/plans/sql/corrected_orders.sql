SELECT *, CAST(NULL AS INTEGER) AS export_no FROM redated_orders
UNION ALL
SELECT * FROM orders_with_revisions ANTI JOIN redated_orders USING (order_id)
