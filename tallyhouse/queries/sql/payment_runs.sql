WITH late AS (
    SELECT (SELECT coalesce(greatest(max(id), (SELECT max(order_id) FROM fct_order_deliveries)), 0) FROM dm_orders)
        + row_number() OVER (ORDER BY delivery_key) AS id, *
    FROM load_late_facts
), dm_orders AS (
    SELECT * FROM dm_orders UNION ALL BY NAME SELECT id, order_sum AS sum FROM late
), fct_order_deliveries AS (
    SELECT * FROM fct_order_deliveries
    UNION ALL BY NAME SELECT id AS order_id, courier_id, delivery_ts, tip_sum, rating FROM late
), owed AS (
    SELECT 1 AS run, * FROM courier_ledger WHERE valid AND (settlement_year, settlement_month) <= (2024, 5)
    UNION ALL SELECT 2, * FROM (${courier_ledger}) WHERE valid AND (settlement_year, settlement_month) <= (2024, 6)
)
SELECT run AS payment_run, courier_id, settlement_year, settlement_month,
    if(lag(courier_reward_sum, 1, 0) OVER runs = 0, 'settlement', 'adjustment') AS kind,
    (courier_reward_sum - lag(courier_reward_sum, 1, 0) OVER runs)::DECIMAL(24,2) AS amount,
    make_timestamp(2024, 5 + run, 11, 0, 0, 0) AS booked_at, run AS refresh_no
FROM owed
WINDOW runs AS (PARTITION BY courier_id, settlement_year, settlement_month ORDER BY run)
QUALIFY amount <> 0
