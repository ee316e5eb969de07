-- A detail run.
WITH dm_couriers AS (
    SELECT id, object_id, name FROM load_dim_couriers
), dm_restaurants AS (
    SELECT id, object_id, name FROM load_dim_restaurants
), dm_orders AS (
    SELECT * FROM orders_after
), fct_order_deliveries AS (
    SELECT * FROM fct_order_deliveries UNION ALL SELECT * FROM written_facts
), dds_cursors AS (
    SELECT * FROM dds_cursors
    UNION ALL SELECT NULL, 'dm_couriers', json_object('max_id', max(id))::VARCHAR FROM dm_couriers
    UNION ALL SELECT NULL, 'dm_restaurants', json_object('max_id', max(id))::VARCHAR FROM dm_restaurants
    UNION ALL SELECT NULL, 'dm_orders', json_object('update_ts', max(order_ts))::VARCHAR FROM dm_orders
    UNION ALL
    SELECT NULL, 'fct_order_deliveries', json_object('update_ts', max(delivery_ts))::VARCHAR FROM fct_order_deliveries
)
SELECT * FROM (${then})
