-- A detail layer built afresh from the typed rows of listed_couriers, placed_orders and made_deliveries.
WITH dm_couriers AS (
    SELECT id, object_id, name FROM listed_couriers
), dm_orders AS (
    SELECT row_number() OVER (ORDER BY object_id) AS id, object_id AS order_key, order_ts, order_sum AS sum
    FROM placed_orders
), fct_order_deliveries AS (
    SELECT o.id AS order_id, c.id AS courier_id, delivery_ts, tip_sum, rating
    FROM made_deliveries
    LEFT JOIN dm_orders o USING (order_key)
    LEFT JOIN dm_couriers c ON courier_key = c.object_id
)
SELECT * FROM (${then})
