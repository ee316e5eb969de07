WITH history AS (
    SELECT courier_id, settlement_year, settlement_month,
        CASE WHEN max(delivery_date) < '2024-07-01' THEN 'kept'
             WHEN min(delivery_date) < '2024-07-01' THEN 'updated'
             ELSE 'inserted' END AS action,
        last(courier_reward_sum ORDER BY delivery_date) FILTER (delivery_date < '2024-07-01') AS previous_reward_sum
    FROM accrued_ledger
    GROUP BY ALL
)
SELECT * FROM courier_ledger JOIN history USING (courier_id, settlement_year, settlement_month)
