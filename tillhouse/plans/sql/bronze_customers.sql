SELECT cell(customer_id) AS customer_id,
       cell(customer_unique_id) AS customer_unique_id,
       cell(customer_zip_code_prefix) AS customer_zip_code_prefix,
       cell(customer_city) AS customer_city,
       cell(customer_state) AS customer_state,
       export_no
FROM raw_customers
