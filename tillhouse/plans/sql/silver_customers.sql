SELECT customer_id,
       customer_unique_id,
       customer_zip_code_prefix AS zip_code_prefix,
       lower(unpadded(customer_city)) AS city,
       upper(unpadded(customer_state)) AS state
FROM bronze_customers
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_unique_id
    ORDER BY customer_id DESC, zip_code_prefix DESC NULLS LAST, city DESC NULLS LAST,
             state DESC NULLS LAST) = 1
