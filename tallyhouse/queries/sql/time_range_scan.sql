SELECT poll_id, page_offset, doc_position, object_id, order_ts, document
FROM confirmed_deliveries
WHERE order_ts BETWEEN '2024-08-10' AND '2024-09-05'
