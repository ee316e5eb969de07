WITH stg_couriers AS (FROM stg_couriers LIMIT 0),
    stg_restaurants AS (FROM stg_restaurants LIMIT 0),
    stg_deliveries AS (FROM stg_deliveries LIMIT 0),
    stg_cursors AS (FROM stg_cursors LIMIT 0),
    dm_couriers AS (FROM dm_couriers LIMIT 0),
    dm_restaurants AS (FROM dm_restaurants LIMIT 0),
    dm_orders AS (FROM dm_orders LIMIT 0),
    fct_order_deliveries AS (FROM fct_order_deliveries LIMIT 0),
    dds_cursors AS (FROM dds_cursors LIMIT 0)
SELECT * FROM (${warehouse_refresh})
