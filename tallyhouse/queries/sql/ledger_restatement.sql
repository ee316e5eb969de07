WITH corrected AS (
    SELECT f.id, courier_id, f.delivery_ts, has_order,
        if(object_id IS NULL, f.order_sum, d.order_sum) AS sum,
        if(object_id IS NULL, f.tip_sum, d.tip_sum) AS tip_sum,
        if(object_id IS NULL, f.rating, d.rating) AS rating
    FROM dated_facts f LEFT JOIN typed_deliveries d ON delivery_key = object_id
), dm_orders AS (
    SELECT id, NULL AS order_key, NULL AS order_ts, sum FROM corrected WHERE has_order
), fct_order_deliveries AS (
    SELECT id AS order_id, courier_id, delivery_ts, tip_sum, rating FROM corrected
)
SELECT courier_id, settlement_year, settlement_month,
    old.courier_reward_sum AS old_reward_sum, new.courier_reward_sum AS new_reward_sum,
    (new_reward_sum - old_reward_sum)::DECIMAL(24,2) AS adjustment
FROM courier_ledger old JOIN (${courier_ledger}) new USING (courier_id, settlement_year, settlement_month)
WHERE old_reward_sum IS DISTINCT FROM new_reward_sum
