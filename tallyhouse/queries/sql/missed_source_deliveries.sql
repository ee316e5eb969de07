SELECT object_id,
    CASE WHEN order_ts > polled_at THEN 'dated_ahead'
         WHEN order_ts < (SELECT date_trunc('second', staging) FROM load_cursors) THEN 'before_cursor'
         ELSE 'broken_scan' END AS reason,
    order_ts, polled_at, count(*) OVER versions AS times_seen
FROM source_documents
WHERE collection = 'deliveries' AND keyed
    AND object_id NOT IN (SELECT object_id FROM staging_after WHERE collection = 'deliveries')
    AND object_id NOT IN (SELECT delivery_key FROM fct_order_deliveries)
WINDOW versions AS (PARTITION BY object_id)
QUALIFY arrival = max(arrival) OVER versions
