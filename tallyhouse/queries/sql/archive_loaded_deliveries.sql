WITH needed AS (
    SELECT delivery_key AS object_id FROM fct_order_deliveries WHERE courier_id IS NULL
    UNION SELECT delivery_key FROM (SELECT * FROM corrected_facts EXCEPT SELECT * FROM fct_order_deliveries)
    UNION SELECT order_key FROM (SELECT * FROM corrected_orders EXCEPT SELECT * FROM dm_orders)
)
SELECT id, object_id, object_value, update_ts
FROM stg_deliveries
JOIN staging_detail_reconciliation USING (object_id)
ANTI JOIN needed USING (object_id)
WHERE status = 'loaded' AND update_ts < '2024-07-01'
