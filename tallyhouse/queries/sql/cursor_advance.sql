WITH ids AS (
    SELECT 'dm_couriers' AS workflow_key, id, is_new, (SELECT couriers FROM load_cursors) AS given
    FROM load_dim_couriers
    UNION ALL SELECT 'dm_restaurants', id, is_new, (SELECT restaurants FROM load_cursors) FROM load_dim_restaurants
), times AS (
    SELECT 'dm_orders' AS workflow_key, order_ts AS ts, id NOT IN (SELECT id FROM dm_orders) AS is_new,
        (SELECT orders FROM load_cursors) AS given
    FROM orders_after
    UNION ALL
    SELECT 'fct_order_deliveries', delivery_ts, is_new, (SELECT facts FROM load_cursors) FROM load_fact_deliveries
)
SELECT workflow_key, printf('{"max_id": "%d"}', max(id)) AS workflow_settings,
    count(*) FILTER (is_new) AS new_rows, max(id) > max(given) AS moved
FROM ids GROUP BY workflow_key
UNION ALL
SELECT workflow_key, printf('{"update_ts": "%s"}', max(ts)::VARCHAR), count(*) FILTER (is_new), max(ts) > max(given)
FROM times GROUP BY workflow_key HAVING count(ts) > 0
