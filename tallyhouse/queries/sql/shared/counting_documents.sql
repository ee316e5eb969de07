-- The documents that a staging run merges.
SELECT * FROM source_documents
WHERE confirmed AND keyed AND (
    collection <> 'deliveries'
    OR order_ts BETWEEN (SELECT date_trunc('second', staging) FROM load_cursors) AND polled_at
)
