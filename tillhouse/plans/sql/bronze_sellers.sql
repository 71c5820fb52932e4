SELECT line_no,
       cell(seller_id) AS seller_id,
       cell(seller_zip_code_prefix) AS seller_zip_code_prefix,
       cell(seller_city) AS seller_city,
       cell(seller_state) AS seller_state
FROM raw_sellers
