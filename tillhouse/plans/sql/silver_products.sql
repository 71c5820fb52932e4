SELECT product_id,
       coalesce(product_category_name_english, 'unknown') AS category_english,
       CAST(coalesce(readable_number(product_weight_g), 0) AS DECIMAL(10, 2)) AS weight_g,
       CAST(coalesce(readable_number(product_length_cm), 0) AS DECIMAL(10, 2)) AS length_cm,
       CAST(coalesce(readable_number(product_height_cm), 0) AS DECIMAL(10, 2)) AS height_cm,
       CAST(coalesce(readable_number(product_width_cm), 0) AS DECIMAL(10, 2)) AS width_cm
FROM bronze_products AS p
LEFT JOIN bronze_category_translation AS t
       ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
WHERE product_id IS NOT NULL
