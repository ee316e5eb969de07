WITH key_rules(table_name, column_name, rule_name, held, target) AS (
    SELECT 'stg_cursors', 'id', 'primary', list(id::VARCHAR), NULL FROM stg_cursors
    UNION ALL SELECT 'stg_couriers', 'id', 'primary', list(id::VARCHAR), NULL FROM stg_couriers
    UNION ALL SELECT 'stg_restaurants', 'id', 'primary', list(id::VARCHAR), NULL FROM stg_restaurants
    UNION ALL SELECT 'stg_deliveries', 'id', 'primary', list(id::VARCHAR), NULL FROM stg_deliveries
    UNION ALL SELECT 'dds_cursors', 'id', 'primary', list(id::VARCHAR), NULL FROM dds_cursors
    UNION ALL SELECT 'dm_couriers', 'id', 'primary', list(id::VARCHAR), NULL FROM dm_couriers
    UNION ALL SELECT 'dm_restaurants', 'id', 'primary', list(id::VARCHAR), NULL FROM dm_restaurants
    UNION ALL SELECT 'dm_orders', 'id', 'primary', list(id::VARCHAR), NULL FROM dm_orders
    UNION ALL SELECT 'fct_order_deliveries', 'id', 'primary', list(id::VARCHAR), NULL FROM fct_order_deliveries
    UNION ALL SELECT 'stg_couriers', 'object_id', 'unique', list(object_id), NULL FROM stg_couriers
    UNION ALL SELECT 'stg_restaurants', 'object_id', 'unique', list(object_id), NULL FROM stg_restaurants
    UNION ALL SELECT 'stg_deliveries', 'object_id', 'unique', list(object_id), NULL FROM stg_deliveries
    UNION ALL SELECT 'dm_couriers', 'object_id', 'unique', list(object_id), NULL FROM dm_couriers
    UNION ALL SELECT 'dm_restaurants', 'object_id', 'unique', list(object_id), NULL FROM dm_restaurants
    UNION ALL SELECT 'dm_orders', 'order_key', 'unique', list(order_key), NULL FROM dm_orders
    UNION ALL SELECT 'fct_order_deliveries', 'delivery_key', 'unique', list(delivery_key), NULL
    FROM fct_order_deliveries
    UNION ALL SELECT 'fct_order_deliveries', 'order_id', 'foreign', list(order_id::VARCHAR), 'dm_orders'
    FROM fct_order_deliveries
    UNION ALL SELECT 'fct_order_deliveries', 'courier_id', 'foreign', list(courier_id::VARCHAR), 'dm_couriers'
    FROM fct_order_deliveries
    UNION ALL SELECT 'fct_order_deliveries', 'restaurant_id', 'foreign', list(restaurant_id::VARCHAR), 'dm_restaurants'
    FROM fct_order_deliveries
), key_values AS (
    SELECT * EXCLUDE (held), unnest(held) AS value FROM key_rules
), judged AS (
    SELECT *,
        CASE rule_name
            WHEN 'primary' THEN value IS NULL OR count(*) OVER copies > 1
            WHEN 'unique' THEN count(value) OVER copies > 1
            ELSE value IS NOT NULL AND NOT EXISTS (
                SELECT * FROM key_values ids
                WHERE ids.table_name = k.target AND ids.rule_name = 'primary' AND ids.value = k.value
            ) END AS broken
    FROM key_values k
    WINDOW copies AS (PARTITION BY table_name, column_name, value)
)
SELECT table_name, column_name, rule_name,
    count(broken) AS row_count,
    count(broken) - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values,
    count(*) FILTER (broken) AS broken_rows,
    max(try_cast(value AS BIGINT)) FILTER (rule_name <> 'unique') AS greatest_id,
    NOT EXISTS (SELECT * FROM judged WHERE broken AND rule_name <> 'foreign') AS adopted
FROM key_rules LEFT JOIN judged USING (table_name, column_name, rule_name)
GROUP BY table_name, column_name, rule_name
