WITH filled(table_name, counts) AS (
    -- Each list holds the table's row count and then the filled cells of each column.
    SELECT 'bronze_orders', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM bronze_orders)
    UNION ALL
    SELECT 'bronze_order_items', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM bronze_order_items)
    UNION ALL
    SELECT 'bronze_customers', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM bronze_customers)
    UNION ALL
    SELECT 'bronze_products', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM bronze_products)
    UNION ALL
    SELECT 'bronze_payments', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM bronze_payments)
    UNION ALL
    SELECT 'bronze_sellers', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM bronze_sellers)
    UNION ALL
    SELECT 'bronze_category_translation', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM bronze_category_translation)
)
SELECT table_name,
       counts[1] AS rows_loaded,
       CAST(counts[1] * len(counts) - list_sum(counts) AS BIGINT) AS null_cells,
       CASE WHEN table_name = 'bronze_orders'
            THEN (SELECT max(readable_time(order_purchase_timestamp)) FROM raw_orders)
       END AS watermark_value
FROM filled
