SELECT f.* REPLACE (s.customer_id AS customer_id), f.customer_id AS ordered_as, o.customer_unique_id
FROM fact_items(customer_members := account_owners) AS f
JOIN account_owners AS o ON o.customer_id = f.customer_id
JOIN silver_customers AS s ON s.customer_unique_id = o.customer_unique_id
