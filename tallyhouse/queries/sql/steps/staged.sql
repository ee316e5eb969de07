-- A staging run that also sees the detail layer, and numbers new members beyond all that it knows.
WITH ids_in_use(collection, id) AS (
    SELECT collection, id FROM staged_rows
    UNION ALL SELECT 'couriers', id FROM dm_couriers
    UNION ALL SELECT 'couriers', courier_id FROM fct_order_deliveries
    UNION ALL SELECT 'couriers', couriers FROM load_cursors
    UNION ALL SELECT 'restaurants', id FROM dm_restaurants
    UNION ALL SELECT 'restaurants', restaurant_id FROM fct_order_deliveries
    UNION ALL SELECT 'restaurants', restaurants FROM load_cursors
), renumbered AS (
    SELECT collection, object_id, object_value, update_ts,
        if(action = 'inserted', coalesce(last_id, 0) + row_number() OVER newcomers, s.id) AS id
    FROM staging_after s
    LEFT JOIN (SELECT collection, max(id) AS last_id FROM ids_in_use GROUP BY ALL) USING (collection)
    WINDOW newcomers AS (PARTITION BY collection, action ORDER BY s.id)
), stg_couriers AS (
    SELECT * FROM renumbered WHERE collection = 'couriers'
), stg_restaurants AS (
    SELECT * FROM renumbered WHERE collection = 'restaurants'
), stg_deliveries AS (
    SELECT * FROM renumbered WHERE collection = 'deliveries'
), stg_cursors AS (
    SELECT * FROM stg_cursors
    UNION ALL
    SELECT NULL, 'api.deliveries', json_object('update_ts', max(update_ts))::VARCHAR FROM counting_documents
)
SELECT * FROM (${then})
