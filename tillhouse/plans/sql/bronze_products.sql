SELECT cell(product_id) AS product_id,
       cell(product_category_name) AS product_category_name,
       cell(product_weight_g) AS product_weight_g,
       cell(product_length_cm) AS product_length_cm,
       cell(product_height_cm) AS product_height_cm,
       cell(product_width_cm) AS product_width_cm
FROM raw_products
