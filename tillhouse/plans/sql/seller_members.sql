-- The seller dimension without its surrogate key.
SELECT seller_id, city, state, zip_code_prefix AS zip_prefix
FROM silver_sellers
