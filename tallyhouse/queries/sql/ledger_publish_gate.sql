WITH candidates AS (
    SELECT *
    FROM accrued_ledger
    JOIN (VALUES (1, DATE '2024-04-01'), (2, DATE '2024-07-11'), (3, DATE 'infinity')) AS refreshes(refresh_no, cutoff)
        ON delivery_date < cutoff
    QUALIFY delivery_date
        = max(delivery_date) OVER (PARTITION BY refresh_no, courier_id, settlement_year, settlement_month)
), passed AS (
    SELECT refresh_no FROM candidates GROUP BY ALL HAVING bool_and(valid)
)
SELECT courier_id, courier_name, settlement_year, settlement_month, orders_count, orders_total_sum, rate_avg,
    order_processing_fee, courier_order_sum, courier_tips_sum, courier_reward_sum, refresh_no
FROM candidates
WHERE refresh_no = (SELECT max(refresh_no) FROM passed)
