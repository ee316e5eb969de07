WITH compared AS (
    SELECT s.object_id, f.id AS fact_id,
        concat_ws(',',
            if(d.address IS DISTINCT FROM f.address, 'address', NULL),
            if(d.delivery_ts IS DISTINCT FROM f.delivery_ts, 'delivery_ts', NULL),
            if(d.rating IS DISTINCT FROM f.rating, 'rate', NULL),
            if(has_order AND d.order_sum IS DISTINCT FROM f.order_sum, 'sum', NULL),
            if(d.tip_sum IS DISTINCT FROM f.tip_sum, 'tip_sum', NULL)
        ) AS differing,
        CASE WHEN d.object_id IS NULL THEN 'unsound'
             WHEN f.id IS NOT NULL AND differing <> '' THEN 'changed'
             WHEN f.id IS NOT NULL THEN 'loaded'
             WHEN d.delivery_ts IS NULL THEN 'undelivered'
             WHEN d.delivery_ts <= (SELECT facts FROM load_cursors) THEN 'late'
             ELSE 'pending' END AS status
    FROM stg_deliveries s
    LEFT JOIN typed_deliveries d ON d.object_id = s.object_id
    LEFT JOIN dated_facts f ON delivery_key = s.object_id
)
SELECT object_id, fact_id, status, if(status = 'changed', differing, NULL) AS changed_fields FROM compared
