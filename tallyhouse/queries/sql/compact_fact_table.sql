SELECT settlement_period, count(*) AS facts, count(DISTINCT delivery_key) AS distinct_keys,
    sum(tip_sum)::DECIMAL(24,2) AS tip_total, min(delivery_ts) AS first_ts, max(delivery_ts) AS last_ts
FROM dated_facts
GROUP BY ALL
