SELECT 'dm_' || collection AS table_name, d.id, object_id, d.name AS old_name, s.name AS new_name
FROM (SELECT 'couriers' AS collection, * FROM dm_couriers UNION ALL SELECT 'restaurants', * FROM dm_restaurants) d
JOIN sound_rows s USING (collection, object_id)
WHERE s.name IS NOT NULL AND s.name IS DISTINCT FROM d.name
