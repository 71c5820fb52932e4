-- The customer dimension after the revisions, without surrogate keys.
SELECT customer_id,
       coalesce(a.customer_unique_id, b.customer_unique_id) AS customer_unique_id,
       if(b.customer_id IS NULL, a.city, b.city) AS city,
       if(b.customer_id IS NULL, a.state, b.state) AS state,
       if(b.customer_id IS NULL, a.zip_prefix, b.zip_prefix) AS zip_prefix,
       CASE WHEN a.customer_id IS NULL THEN 'inserted'
            WHEN b.customer_id IS NOT NULL
             AND (a.city, a.state, a.zip_prefix) IS DISTINCT FROM (b.city, b.state, b.zip_prefix)
            THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM customer_members AS a
FULL JOIN customer_members(raw_customers := revised_customer_lines) AS b USING (customer_id)
