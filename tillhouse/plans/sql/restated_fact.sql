-- What restating the loaded fact makes of each row, without surrogate keys.
SELECT *, 'deleted' AS outcome
FROM fact_items ANTI JOIN corrected_fact_items USING (order_id, order_item_id)
UNION ALL
SELECT *, 'inserted'
FROM corrected_fact_items ANTI JOIN fact_items USING (order_id, order_item_id)
UNION ALL
SELECT fresh.*, if(fresh IS DISTINCT FROM loaded, 'updated', 'unchanged')
FROM corrected_fact_items AS fresh
JOIN fact_items AS loaded USING (order_id, order_item_id)
