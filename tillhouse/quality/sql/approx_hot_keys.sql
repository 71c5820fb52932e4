SELECT column_name, key_value, count(*) AS approx_lines,
       CAST(sum(count(*)) OVER (PARTITION BY column_name) AS BIGINT) AS total_lines
FROM (SELECT seller_id, product_id FROM bronze_order_items)
UNPIVOT (key_value FOR column_name IN (seller_id, product_id))
GROUP BY column_name, key_value
QUALIFY approx_lines * 100 >= total_lines
