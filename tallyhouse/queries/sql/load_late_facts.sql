SELECT d.object_id AS delivery_key, delivery_ts,
    year(delivery_ts - INTERVAL 10 DAY)::SMALLINT AS settlement_year,
    month(delivery_ts - INTERVAL 10 DAY)::SMALLINT AS settlement_month,
    c.id AS courier_id, o.id IS NULL AS order_added, if(o.id IS NULL, d.order_sum, o.sum) AS order_sum, tip_sum, rating
FROM typed_deliveries d
LEFT JOIN dm_orders o ON d.object_id = o.order_key
LEFT JOIN dm_couriers c ON courier_key = c.object_id
WHERE delivery_ts <= (SELECT facts FROM load_cursors)
    AND d.object_id NOT IN (SELECT delivery_key FROM fct_order_deliveries)
