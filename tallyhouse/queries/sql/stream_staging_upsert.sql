SELECT collection, object_id, document AS object_value, update_ts, poll_id, page_offset, doc_position
FROM latest_documents
