WITH listed_couriers AS (
    SELECT arrival AS id, object_id, name FROM latest_documents WHERE collection = 'couriers'
), placed_orders AS (
    SELECT * FROM latest_documents WHERE collection = 'deliveries' AND bad_fields IS NULL
), made_deliveries AS (
    SELECT * REPLACE (object_id AS order_key) FROM placed_orders
)
SELECT * FROM (${reloaded.ledger_by_key})
