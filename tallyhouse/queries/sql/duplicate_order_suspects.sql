SELECT delivery_key, lag(delivery_key) OVER alike AS previous_key, courier_id, order_sum,
    epoch_us(order_ts) - epoch_us(lag(order_ts) OVER alike) AS gap_micros
FROM dated_facts
WHERE courier_id IS NOT NULL AND address IS NOT NULL AND order_ts IS NOT NULL AND order_sum IS NOT NULL
WINDOW alike AS (PARTITION BY courier_id, address, order_sum ORDER BY order_ts, id)
QUALIFY gap_micros <= 60_000_000
