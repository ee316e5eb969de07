-- The last keyed document of every key, confirmed or not.
SELECT * FROM source_documents
WHERE keyed
QUALIFY arrival = max(arrival) OVER (PARTITION BY collection, object_id)
