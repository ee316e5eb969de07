-- The three staging tables as one.
SELECT 'couriers' AS collection, id, object_id, object_value, NULL::TIMESTAMP AS update_ts FROM stg_couriers
UNION ALL SELECT 'restaurants', id, object_id, object_value, NULL FROM stg_restaurants
UNION ALL SELECT 'deliveries', id, object_id, object_value, update_ts FROM stg_deliveries
