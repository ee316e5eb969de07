SELECT as_of, collection, object_id, poll_id, page_offset, doc_position, document,
    min(polled_at) OVER versions AS first_seen,
    max(polled_at) OVER versions AS last_seen,
    count(*) OVER versions AS times_seen
FROM source_documents
JOIN (VALUES (TIMESTAMP '2024-09-08'), (TIMESTAMP '2024-09-22')) AS moments(as_of) ON polled_at <= as_of
WHERE keyed
WINDOW versions AS (PARTITION BY as_of, collection, object_id)
QUALIFY arrival = max(arrival) OVER versions
