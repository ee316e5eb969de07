-- The ledger as it stood at the end of each working day.
WITH totals AS (
    SELECT DISTINCT courier_id, courier_name, settlement_year, settlement_month, delivery_ts::DATE AS delivery_date,
        count(*) FILTER (has_order) OVER so_far AS orders_count,
        sum(order_sum) OVER so_far AS total,
        sum(rating) OVER so_far AS points,
        count(rating) OVER so_far AS ratings,
        sum(tip_sum) OVER so_far AS tips
    FROM ledger_facts
    WINDOW so_far AS (PARTITION BY courier_id, settlement_period ORDER BY delivery_ts::DATE)
), priced AS (
    SELECT *,
        CASE WHEN points >= 4.9 * ratings THEN 10 WHEN points >= 4.5 * ratings THEN 8
             WHEN points >= 4 * ratings THEN 7 WHEN ratings > 0 THEN 5 END AS tier_percent,
        CASE tier_percent WHEN 10 THEN 200 WHEN 8 THEN 175 WHEN 7 THEN 150 WHEN 5 THEN 100 END AS order_minimum,
        total * tier_percent * 0.01 AS payout,
        try_cast(total AS DECIMAL(14,2)) AS orders_total_sum,
        (sign(points) * (((200 * abs(points))::HUGEINT + ratings) // (2 * ratings)) * 0.01)::DECIMAL(3,2) AS rate_avg,
        try_cast(total * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
        try_cast(payout AS DECIMAL(14,2)) AS courier_order_sum,
        try_cast(tips AS DECIMAL(14,2)) AS courier_tips_sum,
        try_cast(payout + 0.95 * tips AS DECIMAL(14,2)) AS courier_reward_sum
    FROM totals
)
SELECT *,
    (courier_name IS NOT NULL AND settlement_year > 1980 AND settlement_year < 2500 AND orders_total_sum >= 0
        AND rate_avg >= 0 AND courier_tips_sum >= 0) IS TRUE AS inputs_valid,
    (inputs_valid AND courier_order_sum >= 0 AND courier_reward_sum IS NOT NULL) IS TRUE AS valid
FROM priced
