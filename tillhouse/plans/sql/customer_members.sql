-- The customer dimension without its surrogate key.
SELECT customer_id, customer_unique_id, city, state, zip_code_prefix AS zip_prefix
FROM silver_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id DESC) = 1
