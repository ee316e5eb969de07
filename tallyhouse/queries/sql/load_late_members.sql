SELECT 'dm_couriers' AS table_name, id, object_id, name
FROM sound_rows
WHERE collection = 'couriers' AND id <= (SELECT couriers FROM load_cursors)
    AND id NOT IN (SELECT id FROM dm_couriers) AND object_id NOT IN (SELECT object_id FROM dm_couriers)
UNION ALL
SELECT 'dm_restaurants', id, object_id, name
FROM sound_rows
WHERE collection = 'restaurants' AND id <= (SELECT restaurants FROM load_cursors)
    AND id NOT IN (SELECT id FROM dm_restaurants) AND object_id NOT IN (SELECT object_id FROM dm_restaurants)
