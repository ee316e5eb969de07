-- The five cursors in one row.
SELECT
    coalesce(max(cursor_ts) FILTER (layer = 'stg' AND workflow_key = 'api.deliveries'), '1980-01-01') AS staging,
    coalesce(max(cursor_id) FILTER (layer = 'dds' AND workflow_key = 'dm_couriers'), 0) AS couriers,
    coalesce(max(cursor_id) FILTER (layer = 'dds' AND workflow_key = 'dm_restaurants'), 0) AS restaurants,
    coalesce(max(cursor_ts) FILTER (layer = 'dds' AND workflow_key = 'dm_orders'), '1980-01-01') AS orders,
    coalesce(max(cursor_ts) FILTER (layer = 'dds' AND workflow_key = 'fct_order_deliveries'), '1980-01-01') AS facts
FROM cursor_read
