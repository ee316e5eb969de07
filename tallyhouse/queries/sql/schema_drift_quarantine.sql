SELECT object_id, id, if(payload IS NULL, 'not_object', 'unreadable') AS reason, bad_fields, object_value
FROM stg_deliveries LEFT JOIN payload_values ON object_value = payload
WHERE payload IS NULL OR bad_fields IS NOT NULL
