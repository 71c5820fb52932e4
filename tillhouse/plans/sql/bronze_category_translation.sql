SELECT cell(product_category_name) AS product_category_name,
       cell(product_category_name_english) AS product_category_name_english
FROM raw_category_translation
