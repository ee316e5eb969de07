-- The facts that the ledger pays.
SELECT f.*, c.name AS courier_name
FROM dated_facts f JOIN dm_couriers c ON courier_id = c.id
WHERE delivery_ts IS NOT NULL
