SELECT f.id AS fact_id, 'order_id' AS column_name, delivery_key, order_id AS missing_id
FROM fct_order_deliveries f ANTI JOIN dm_orders d ON order_id = d.id WHERE order_id IS NOT NULL
UNION ALL
SELECT f.id, 'courier_id', delivery_key, courier_id
FROM fct_order_deliveries f ANTI JOIN dm_couriers d ON courier_id = d.id WHERE courier_id IS NOT NULL
UNION ALL
SELECT f.id, 'restaurant_id', delivery_key, restaurant_id
FROM fct_order_deliveries f ANTI JOIN dm_restaurants d ON restaurant_id = d.id WHERE restaurant_id IS NOT NULL
