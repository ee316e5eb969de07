WITH listed_couriers AS (SELECT * FROM sound_rows WHERE collection = 'couriers'),
    placed_orders AS (SELECT * FROM typed_deliveries WHERE order_ts > '1980-01-01'),
    made_deliveries AS (SELECT * FROM typed_deliveries WHERE delivery_ts > '1980-01-01')
SELECT * FROM (${reloaded.courier_ledger})
