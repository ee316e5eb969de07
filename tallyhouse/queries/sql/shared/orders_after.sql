-- The order dimension after a run that also sees the facts, and keeps new ids clear of all that they point at.
SELECT id, order_key, order_ts, sum FROM dm_orders
UNION ALL
SELECT coalesce(greatest((SELECT max(id) FROM dm_orders), (SELECT max(order_id) FROM fct_order_deliveries)), 0)
        + row_number() OVER (ORDER BY id),
    order_key, order_ts, order_sum
FROM load_dim_orders
