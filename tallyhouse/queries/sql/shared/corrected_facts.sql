-- All facts, with the values that their payloads now give.
SELECT f.id, f.delivery_key, f.order_id,
    coalesce((SELECT max(c.id) FROM dm_couriers c WHERE c.object_id = p.courier_key), f.courier_id) AS courier_id,
    coalesce(p.delivery_ts, f.delivery_ts) AS delivery_ts,
    coalesce(p.tip_sum, f.tip_sum) AS tip_sum,
    coalesce(p.rating, f.rating) AS rating,
    coalesce(p.address, f.address) AS address,
    f.restaurant_id
FROM fct_order_deliveries f LEFT JOIN latest_payloads p ON f.delivery_key = p.object_id
