-- Every document with its fields, numbered in order of arrival.
SELECT e.*, v.*,
    if(collection = 'deliveries', usable_order_key, member_key) AS object_id,
    if(collection = 'deliveries', order_ts, NULL) AS update_ts,
    object_id IS NOT NULL AND (collection <> 'deliveries' OR order_ts IS NOT NULL) AS keyed,
    outcome = 'complete' AND page_offset < stop_offset AND page_offset >= 0 AND page_offset % 50 = 0 AS confirmed,
    row_number() OVER (ORDER BY poll_id, page_offset, doc_position) AS arrival
FROM page_elements e
JOIN scan_stops USING (collection, poll_id)
LEFT JOIN payload_values v ON document = payload
