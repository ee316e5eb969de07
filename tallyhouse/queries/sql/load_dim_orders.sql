SELECT object_id AS order_key,
    (SELECT coalesce(max(id), 0) FROM dm_orders) + row_number() OVER (ORDER BY order_ts, object_id) AS id,
    order_ts, order_sum
FROM due_rows
WHERE table_name = 'dm_orders' AND object_id NOT IN (SELECT order_key FROM dm_orders)
