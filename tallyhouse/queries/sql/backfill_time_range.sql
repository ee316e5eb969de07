SELECT object_id, if(s.id IS NULL, 'inserted', 'updated') AS action, order_ts AS update_ts,
    s.update_ts AS previous_update_ts, d.poll_id, d.page_offset, d.doc_position
FROM confirmed_deliveries d LEFT JOIN stg_deliveries s USING (object_id)
WHERE order_ts BETWEEN '2024-08-10' AND '2024-09-05'
QUALIFY arrival = max(arrival) OVER (PARTITION BY object_id)
