SELECT id, object_id, name, false AS is_new FROM dm_couriers
UNION ALL
SELECT id, object_id, name, true
FROM due_rows
WHERE table_name = 'dm_couriers'
    AND id NOT IN (SELECT id FROM dm_couriers) AND object_id NOT IN (SELECT object_id FROM dm_couriers)
