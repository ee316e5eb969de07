-- The facts that this_run appends, with what they link to.
SELECT delivery_key, (SELECT run FROM this_run) AS run, delivery_ts, tip_sum, rating,
    object_id AS courier_key, sum AS order_sum
FROM written_facts
LEFT JOIN load_dim_couriers c ON courier_id = c.id
LEFT JOIN orders_after o ON order_id = o.id
