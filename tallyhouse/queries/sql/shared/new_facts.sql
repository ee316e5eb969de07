-- The facts that a detail run selects.
SELECT (SELECT coalesce(max(id), 0) FROM fct_order_deliveries)
        + row_number() OVER (ORDER BY delivery_ts, d.object_id) AS id,
    d.object_id AS delivery_key, o.id AS order_id, c.id AS courier_id, delivery_ts, tip_sum, rating, address,
    1::BIGINT AS restaurant_id
FROM due_rows d
LEFT JOIN orders_after o USING (order_key)
LEFT JOIN load_dim_couriers c ON courier_key = c.object_id
WHERE table_name = 'fct_order_deliveries' AND d.object_id NOT IN (SELECT delivery_key FROM fct_order_deliveries)
