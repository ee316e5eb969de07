WITH topped_up AS (
    SELECT * EXCLUDE (courier_order_sum, courier_reward_sum, valid),
        order_minimum * orders_count > payout AS minimum_applied,
        if(minimum_applied, order_minimum * orders_count, payout) AS guaranteed
    FROM closed_ledger
)
SELECT courier_id, courier_name, settlement_year, settlement_month, orders_count, orders_total_sum, rate_avg,
    order_processing_fee,
    try_cast(guaranteed AS DECIMAL(14,2)) AS courier_order_sum,
    courier_tips_sum,
    try_cast(guaranteed + 0.95 * tips AS DECIMAL(14,2)) AS courier_reward_sum,
    (inputs_valid AND courier_order_sum >= 0 AND courier_reward_sum IS NOT NULL) IS TRUE AS valid,
    minimum_applied
FROM topped_up
