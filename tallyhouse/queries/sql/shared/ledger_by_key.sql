-- The ledger with business keys in place of ids.
SELECT object_id AS courier_key, ledger.* EXCLUDE (courier_id)
FROM courier_ledger ledger JOIN dm_couriers ON courier_id = id
