WITH cells AS (
    SELECT 'raw_orders' AS source_table, * FROM bronze_orders
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (* EXCLUDE (export_no)))
    UNION ALL
    SELECT 'raw_customers', * FROM bronze_customers
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (* EXCLUDE (export_no)))
    UNION ALL
    SELECT 'raw_order_items', *
    FROM (SELECT * REPLACE (CAST(order_item_id AS TEXT) AS order_item_id) FROM bronze_order_items)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (* EXCLUDE (export_no)))
    UNION ALL
    SELECT 'raw_payments', *
    FROM (SELECT * REPLACE (CAST(payment_sequential AS TEXT) AS payment_sequential,
                            CAST(payment_installments AS TEXT) AS payment_installments)
          FROM bronze_payments)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (* EXCLUDE (export_no)))
), exports AS (
    SELECT source_table,
           column_name,
           export_no,
           count(*) AS line_count,
           count(*) FILTER (CASE WHEN regexp_matches(column_name, '_(timestamp|at|date)$')
                                 THEN readable_time(content) IS NULL
                                 WHEN regexp_matches(column_name, '^price$|_value$')
                                 THEN readable_number(content) IS NULL
                                 ELSE content IS NULL
                            END) AS unusable_cells
    FROM cells
    GROUP BY source_table, column_name, export_no
), compared AS (
    SELECT e.*,
           e.unusable_cells / e.line_count AS unusable_share,
           sum(b.unusable_cells) / sum(b.line_count) AS earlier_share,
           (e.unusable_cells + sum(b.unusable_cells)) / (e.line_count + sum(b.line_count))
               AS pooled,
           1 / e.line_count + 1 / sum(b.line_count) AS scale
    FROM exports AS e
    LEFT JOIN exports AS b
      ON (b.source_table, b.column_name) = (e.source_table, e.column_name)
     AND b.export_no < e.export_no
    GROUP BY e.source_table, e.column_name, e.export_no, e.line_count, e.unusable_cells
)
SELECT * EXCLUDE (pooled, scale),
       (unusable_share - earlier_share) / nullif(sqrt(pooled * (1 - pooled) * scale), 0) AS z_score,
       coalesce(abs(z_score) > 3 AND abs(unusable_share - earlier_share) > 0.01, false) AS drifted
FROM compared
