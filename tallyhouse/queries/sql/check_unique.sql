WITH held AS (
    SELECT 'dm_couriers' AS table_name, 'object_id' AS column_name, id, object_id FROM dm_couriers
    UNION ALL SELECT 'dm_restaurants', 'object_id', id, object_id FROM dm_restaurants
    UNION ALL SELECT 'dm_orders', 'order_key', id, order_key FROM dm_orders
    UNION ALL SELECT 'fct_order_deliveries', 'delivery_key', id, delivery_key FROM fct_order_deliveries
)
SELECT table_name, column_name, d.id AS staged_id, object_id, held.id AS existing_id
FROM due_rows d JOIN held USING (table_name, object_id)
UNION ALL
SELECT table_name, 'id', id, d.object_id, id
FROM due_rows d JOIN held USING (table_name, id)
WHERE table_name IN ('dm_couriers', 'dm_restaurants')
