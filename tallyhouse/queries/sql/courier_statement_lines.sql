WITH running AS (
    SELECT delivery_key, courier_id, settlement_year, settlement_month, row_number() OVER so_far AS line_no,
        (sum(coalesce(order_sum, 0) * tier_percent * 0.01 + coalesce(tip_sum, 0) * 0.95) OVER so_far)::DECIMAL(24,2)
            AS running_reward
    FROM ledger_facts JOIN closed_ledger USING (courier_id, settlement_year, settlement_month)
    WHERE valid
    WINDOW so_far AS (PARTITION BY courier_id, settlement_period ORDER BY delivery_ts, id)
)
SELECT * EXCLUDE (running_reward),
    (running_reward - lag(running_reward, 1, 0) OVER so_far)::DECIMAL(24,2) AS line_reward,
    running_reward
FROM running
WINDOW so_far AS (PARTITION BY courier_id, settlement_year, settlement_month ORDER BY line_no)
