WITH lost AS (
    SELECT order_id, export_no, readable_time(order_purchase_timestamp) AS purchased_at
    FROM bronze_orders
    EXCEPT ALL
    SELECT order_id, export_no, purchased_at FROM order_loads
), marked AS (
    SELECT *,
           if(export_no = 2,
              (SELECT max(purchased_at) FROM order_loads WHERE load_no <= 1),
              (SELECT max(purchased_at) FROM order_loads WHERE load_no <= 2)) AS watermark
    FROM lost
)
SELECT *,
       if(purchased_at IS NULL, 'unreadable_time', 'late') AS reason,
       date_diff('second', purchased_at, watermark) AS seconds_behind,
       coalesce(order_id IN (SELECT order_id FROM order_loads), false) AS order_in_bronze
FROM marked
