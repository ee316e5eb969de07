WITH cells AS (
    SELECT courier_id, settlement_year, settlement_month,
        unnest(['courier_name', 'settlement_year', 'orders_total_sum', 'rate_avg', 'order_processing_fee',
            'courier_order_sum', 'courier_tips_sum', 'courier_reward_sum']) AS column_name,
        unnest([length(courier_name), settlement_year, orders_total_sum, rate_avg, order_processing_fee,
            courier_order_sum, courier_tips_sum, courier_reward_sum])::DECIMAL(14,2) AS cell
    FROM courier_ledger
)
SELECT * EXCLUDE (cell), if(cell IS NULL, 'not_null', 'range') AS rule_name, cell AS bad_value
FROM cells
WHERE cell IS NULL
    OR column_name = 'settlement_year' AND (cell <= 1980 OR cell >= 2500)
    OR column_name NOT IN ('order_processing_fee', 'courier_reward_sum') AND cell < 0
