-- The sound staged deliveries, one per key.
SELECT * FROM sound_rows
WHERE collection = 'deliveries'
QUALIFY id = max(id) OVER (PARTITION BY object_id)
