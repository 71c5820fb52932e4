SELECT seller_id,
       seller_zip_code_prefix AS zip_code_prefix,
       lower(unpadded(seller_city)) AS city,
       upper(unpadded(seller_state)) AS state
FROM bronze_sellers
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY line_no) = 1
