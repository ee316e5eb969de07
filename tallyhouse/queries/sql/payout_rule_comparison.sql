WITH payouts AS (
    SELECT courier_id, settlement_year, settlement_month,
        round(payout, 2) AS plain,
        round(greatest(payout, order_minimum * orders_count), 2) AS per_period,
        round(sum(greatest(coalesce(order_sum, 0) * tier_percent * 0.01, order_minimum)), 2) AS per_order
    FROM closed_ledger JOIN ledger_facts USING (courier_id, settlement_year, settlement_month)
    WHERE valid AND has_order
    GROUP BY ALL
)
SELECT settlement_year, settlement_month, count(*) AS couriers,
    sum(plain)::DECIMAL(24,2) AS payout_no_minimum,
    sum(per_period)::DECIMAL(24,2) AS payout_period_minimum,
    sum(per_order)::DECIMAL(24,2) AS payout_order_minimum
FROM payouts
GROUP BY ALL
