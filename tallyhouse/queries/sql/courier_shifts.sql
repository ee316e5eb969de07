WITH pauses AS (
    SELECT *,
        delivery_ts > lag(delivery_ts) OVER (PARTITION BY courier_id ORDER BY delivery_ts) + INTERVAL 2 HOUR AS rested
    FROM dated_facts
    WHERE courier_id IS NOT NULL AND delivery_ts IS NOT NULL
), shifts AS (
    SELECT *, count(*) FILTER (rested) OVER (PARTITION BY courier_id ORDER BY delivery_ts) AS shift_no FROM pauses
)
SELECT courier_id, min(delivery_ts) AS shift_start, max(delivery_ts) AS shift_end, count(*) AS deliveries,
    sum(order_sum)::DECIMAL(24,2) AS order_total, sum(tip_sum)::DECIMAL(24,2) AS tip_total
FROM shifts
GROUP BY courier_id, shift_no
