WITH listings AS (
    SELECT object_id, polled_at, name FROM source_documents
    WHERE collection = 'couriers' AND confirmed AND keyed
    QUALIFY arrival = max(arrival) OVER (PARTITION BY object_id, polled_at)
), starts AS (
    SELECT * FROM listings
    WINDOW history AS (PARTITION BY object_id ORDER BY polled_at)
    QUALIFY row_number() OVER history = 1 OR name IS DISTINCT FROM lag(name) OVER history
)
SELECT object_id, (row_number() OVER history)::INTEGER AS version_no, name,
    polled_at AS valid_from, lead(polled_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY object_id ORDER BY polled_at)
