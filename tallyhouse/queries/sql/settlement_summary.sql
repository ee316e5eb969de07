SELECT settlement_year, settlement_month, tier_percent, count(*) AS couriers,
    sum(orders_count)::BIGINT AS orders_count,
    sum(orders_total_sum)::DECIMAL(24,2) AS orders_total_sum,
    sum(order_processing_fee)::DECIMAL(24,2) AS order_processing_fee,
    sum(courier_order_sum)::DECIMAL(24,2) AS courier_order_sum,
    sum(courier_tips_sum)::DECIMAL(24,2) AS courier_tips_sum,
    sum(courier_reward_sum)::DECIMAL(24,2) AS courier_reward_sum
FROM closed_ledger
WHERE valid
GROUP BY ALL
