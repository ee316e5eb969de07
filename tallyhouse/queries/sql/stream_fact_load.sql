SELECT d.object_id AS delivery_key, c.id AS courier_id, delivery_ts, order_sum, tip_sum, rating
FROM source_documents d LEFT JOIN dm_couriers c ON courier_key = c.object_id
WHERE collection = 'deliveries' AND keyed AND bad_fields IS NULL AND delivery_ts IS NOT NULL
    AND d.object_id NOT IN (SELECT delivery_key FROM fct_order_deliveries)
QUALIFY arrival = min(arrival) OVER (PARTITION BY d.object_id)
