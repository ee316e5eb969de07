SELECT courier_id, courier_name, settlement_year, settlement_month, orders_count, orders_total_sum, rate_avg,
    order_processing_fee, courier_order_sum, courier_tips_sum, courier_reward_sum, valid
FROM closed_ledger
