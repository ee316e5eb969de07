SELECT * EXCLUDE (valid), if(valid, 'ledger', 'holdback') AS stored_in FROM courier_ledger
