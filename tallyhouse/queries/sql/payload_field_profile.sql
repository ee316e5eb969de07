SELECT field_name, json_type, count(*) AS payloads,
    payloads / (SELECT count(*) FROM stg_deliveries JOIN json_objects ON object_value = payload) AS share,
    min(update_ts) AS first_seen, max(update_ts) AS last_seen,
    field_name IN ('order_id', 'order_ts', 'courier_id', 'address', 'delivery_ts', 'rate', 'sum', 'tip_sum') AS expected
FROM stg_deliveries JOIN json_fields ON object_value = payload
GROUP BY field_name, json_type
