SELECT object_id, id, action, update_ts, courier_key, tip_sum, documents_merged,
    (SELECT max(update_ts) FROM counting_documents) AS next_cursor
FROM staging_after JOIN payload_values ON object_value = payload
WHERE collection = 'deliveries' AND action <> 'kept'
