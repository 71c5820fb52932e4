SELECT * FROM fact_items(raw_orders := corrected_orders, raw_order_items := corrected_items)
