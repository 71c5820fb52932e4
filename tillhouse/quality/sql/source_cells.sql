-- Every text cell of the sources with weight 1, and one null of weight 0 in each column.
SELECT 'raw_orders' AS source_table, *
FROM (SELECT * EXCLUDE (export_no), 1 AS weight FROM raw_orders UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (* EXCLUDE (weight)))
UNION ALL
SELECT 'raw_order_items', *
FROM (SELECT * EXCLUDE (order_item_id, export_no), 1 AS weight FROM raw_order_items
      UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (* EXCLUDE (weight)))
UNION ALL
SELECT 'raw_customers', *
FROM (SELECT * EXCLUDE (export_no), 1 AS weight FROM raw_customers
      UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (* EXCLUDE (weight)))
UNION ALL
SELECT 'raw_products', *
FROM (SELECT *, 1 AS weight FROM raw_products UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (* EXCLUDE (weight)))
UNION ALL
SELECT 'raw_payments', *
FROM (SELECT order_id, payment_type, payment_value, 1 AS weight FROM raw_payments
      UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (* EXCLUDE (weight)))
UNION ALL
SELECT 'raw_sellers', *
FROM (SELECT * EXCLUDE (line_no), 1 AS weight FROM raw_sellers UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (* EXCLUDE (weight)))
UNION ALL
SELECT 'raw_category_translation', *
FROM (SELECT *, 1 AS weight FROM raw_category_translation UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (* EXCLUDE (weight)))
