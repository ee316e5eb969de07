WITH lags AS (
    SELECT polled_at, epoch_us(polled_at) - epoch_us(delivery_ts) AS micros
    FROM confirmed_deliveries
    WHERE bad_fields IS NULL AND delivery_ts IS NOT NULL
    QUALIFY arrival = min(arrival) OVER (PARTITION BY object_id)
)
SELECT polled_at::DATE AS poll_date, count(*) AS deliveries,
    count(*) FILTER (micros > 900_000_000) AS over_15_minutes,
    count(*) FILTER (micros > 3_600_000_000) AS over_1_hour,
    count(*) FILTER (micros > 86_400_000_000) AS over_1_day,
    floor(max(micros) * 0.000001)::BIGINT AS max_lag_seconds
FROM lags
GROUP BY ALL
