-- The size, amount and time cursor of each staging and detail table.
WITH contents(table_name, business_key, amount) AS (
    SELECT 'stg_' || collection, object_id, NULL FROM staged_rows
    UNION ALL SELECT 'dm_couriers', object_id, NULL FROM dm_couriers
    UNION ALL SELECT 'dm_restaurants', object_id, NULL FROM dm_restaurants
    UNION ALL SELECT 'dm_orders', order_key, sum FROM dm_orders
    UNION ALL SELECT 'fct_order_deliveries', delivery_key, tip_sum FROM fct_order_deliveries
), cursors(table_name, cursor_ts) AS (
    SELECT 'stg_deliveries', staging FROM load_cursors
    UNION ALL SELECT 'dm_orders', orders FROM load_cursors
    UNION ALL SELECT 'fct_order_deliveries', facts FROM load_cursors
    UNION ALL SELECT unnest(['stg_couriers', 'stg_restaurants', 'dm_couriers', 'dm_restaurants']), NULL
)
SELECT table_name, count(business_key) AS row_count, count(DISTINCT business_key) AS key_count,
    sum(amount)::DECIMAL(24,2) AS amount_total, cursor_ts
FROM cursors LEFT JOIN contents USING (table_name)
GROUP BY ALL
