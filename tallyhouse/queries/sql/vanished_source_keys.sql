WITH listed AS (
    SELECT collection, object_id, polled_at
    FROM source_documents
    WHERE collection <> 'deliveries' AND confirmed AND keyed
)
SELECT collection, object_id, id, last_seen
FROM staged_rows
JOIN (SELECT collection, max(polled_at) AS latest FROM listed GROUP BY ALL) USING (collection)
LEFT JOIN (SELECT collection, object_id, max(polled_at) AS last_seen FROM listed GROUP BY ALL)
    USING (collection, object_id)
WHERE last_seen IS NULL OR last_seen < latest
