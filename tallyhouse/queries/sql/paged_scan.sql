SELECT collection, poll_id, page_offset, doc_position, polled_at, object_id, document
FROM source_documents
WHERE confirmed
