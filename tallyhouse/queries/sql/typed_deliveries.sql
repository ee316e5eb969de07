SELECT object_id, order_key, courier_key, address, order_ts, delivery_ts, order_sum, tip_sum, rating
FROM sound_rows
WHERE collection = 'deliveries'
