-- The seller dimension after the next seller file, without surrogate keys.
WITH offered AS (SELECT * FROM seller_members(raw_sellers := bronze_sellers_refresh))
SELECT *, 'unchanged' AS outcome
FROM seller_members ANTI JOIN offered USING (seller_id)
UNION ALL
SELECT b.*,
       CASE WHEN a.seller_id IS NULL THEN 'inserted'
            WHEN a IS DISTINCT FROM b THEN 'updated'
            ELSE 'unchanged'
       END
FROM offered AS b
LEFT JOIN seller_members AS a ON a.seller_id = b.seller_id
