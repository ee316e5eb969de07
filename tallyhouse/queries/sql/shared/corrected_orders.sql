-- All orders, with the values that their payloads now give.
SELECT o.id, o.order_key, coalesce(p.order_ts, o.order_ts) AS order_ts, coalesce(p.order_sum, o.sum) AS sum
FROM dm_orders o LEFT JOIN latest_payloads p ON o.order_key = p.object_id
