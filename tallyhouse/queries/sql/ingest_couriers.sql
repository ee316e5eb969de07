SELECT object_id, id, action, name, documents_merged
FROM staging_after LEFT JOIN payload_values ON object_value = payload
WHERE collection = 'couriers'
