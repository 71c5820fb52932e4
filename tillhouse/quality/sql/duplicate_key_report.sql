WITH lines(source_table, key_text, content) AS (
    SELECT 'raw_orders', order_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (export_no))))
    FROM bronze_orders
    UNION ALL
    SELECT 'raw_order_items', order_id || '#' || order_item_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (export_no))))
    FROM bronze_order_items
    UNION ALL
    SELECT 'raw_payments', order_id || '#' || payment_sequential,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (export_no))))
    FROM bronze_payments
    UNION ALL
    SELECT 'raw_customers', customer_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (export_no))))
    FROM bronze_customers
    UNION ALL
    SELECT 'raw_products', product_id, to_json(struct_pack(*COLUMNS(*)))
    FROM bronze_products
    UNION ALL
    SELECT 'raw_sellers', seller_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (line_no))))
    FROM bronze_sellers
    UNION ALL
    SELECT 'raw_category_translation', product_category_name, to_json(struct_pack(*COLUMNS(*)))
    FROM bronze_category_translation
)
SELECT source_table, key_text, count(*) AS line_count, count(DISTINCT content) AS version_count
FROM lines
WHERE key_text IS NOT NULL
GROUP BY source_table, key_text
HAVING line_count > 1
