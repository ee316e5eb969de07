SELECT * FROM (${staged.loaded.ledger_by_key})
