WITH full_loads(collection, key_field) AS (
    VALUES ('deliveries', 'order_id'), ('deliveries', 'courier_id'), ('couriers', 'id'), ('restaurants', 'name')
)
SELECT collection, key_field, as_key AS object_id, document AS object_value, poll_id, page_offset, doc_position,
    count(*) OVER versions AS documents_merged
FROM source_documents
JOIN full_loads USING (collection)
JOIN json_fields f ON document = f.payload AND field_name = key_field
WHERE confirmed AND as_key IS NOT NULL
WINDOW versions AS (PARTITION BY collection, key_field, as_key)
QUALIFY arrival = max(arrival) OVER versions
