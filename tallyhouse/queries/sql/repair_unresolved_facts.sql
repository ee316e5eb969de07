SELECT f.id AS fact_id, delivery_key,
    coalesce(f.order_id, o.id) AS order_id, coalesce(f.courier_id, c.id) AS courier_id,
    CASE WHEN c.id IS NULL THEN 'order' WHEN o.id IS NULL THEN 'courier' ELSE 'both' END AS repaired
FROM fct_order_deliveries f
LEFT JOIN dm_orders o ON o.order_key = if(f.order_id IS NULL, delivery_key, NULL)
LEFT JOIN typed_deliveries d ON d.object_id = if(f.courier_id IS NULL, delivery_key, NULL)
LEFT JOIN dm_couriers c ON c.object_id = courier_key
WHERE o.id IS NOT NULL OR c.id IS NOT NULL
