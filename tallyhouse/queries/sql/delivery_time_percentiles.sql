WITH durations AS (
    SELECT courier_id, settlement_year, settlement_month, count(*) AS deliveries,
        list_sort(list((epoch_us(delivery_ts) - epoch_us(order_ts)) // 1_000_000)) AS ascending
    FROM dated_facts
    WHERE courier_id IS NOT NULL AND delivery_ts >= order_ts
    GROUP BY ALL
)
SELECT * EXCLUDE (ascending),
    ascending[(deliveries + 1) // 2] AS median_seconds,
    ascending[(9 * deliveries + 9) // 10] AS p90_seconds,
    ascending[deliveries] AS max_seconds
FROM durations
