SELECT collection, poll_id, page_offset, doc_position,
    CASE WHEN payload IS NULL THEN 'not_object'
         WHEN if(collection = 'deliveries', order_key, member_text) IS NULL THEN 'missing_key'
         WHEN object_id IS NULL THEN 'bad_key'
         WHEN order_ts_text IS NULL THEN 'missing_order_ts'
         ELSE 'bad_order_ts' END AS reason,
    object_id, document
FROM source_documents
WHERE confirmed AND NOT keyed
