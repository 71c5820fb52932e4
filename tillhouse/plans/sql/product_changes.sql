-- The product dimension after the revisions, without surrogate keys.
WITH offered AS (SELECT * FROM product_members(raw_products := revised_products))
SELECT *, 'unchanged' AS outcome
FROM product_members ANTI JOIN offered USING (product_id)
UNION ALL
SELECT b.*,
       CASE WHEN a.product_id IS NULL THEN 'inserted'
            WHEN a IS DISTINCT FROM b THEN 'updated'
            ELSE 'unchanged'
       END
FROM offered AS b
LEFT JOIN product_members AS a ON a.product_id = b.product_id
