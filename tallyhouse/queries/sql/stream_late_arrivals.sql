WITH firsts AS (
    SELECT object_id, polled_at, delivery_ts
    FROM source_documents
    WHERE collection = 'deliveries' AND keyed AND bad_fields IS NULL AND delivery_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY polled_at, arrival) = 1
)
SELECT *, greatest(max(delivery_ts) OVER earlier_polls, TIMESTAMP '1980-01-01') AS high_water_mark
FROM firsts
WINDOW earlier_polls AS (ORDER BY polled_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY delivery_ts <= high_water_mark
