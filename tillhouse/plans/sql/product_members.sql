-- The product dimension without its surrogate key.
SELECT *
FROM silver_products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY category_english DESC, weight_g DESC, length_cm DESC, height_cm DESC, width_cm DESC) = 1
