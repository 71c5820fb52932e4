SELECT customer_id, max(customer_unique_id) AS customer_unique_id
FROM bronze_customers
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY customer_id
