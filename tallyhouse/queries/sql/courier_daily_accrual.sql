SELECT courier_id, delivery_date, orders_count, orders_total_sum, rate_avg, courier_tips_sum, courier_reward_sum
FROM accrued_ledger
