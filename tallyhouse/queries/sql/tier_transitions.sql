WITH tiers AS (
    SELECT courier_id, make_date(settlement_year, settlement_month, 1) AS first_day, tier_percent
    FROM closed_ledger
    WHERE tier_percent IS NOT NULL
), earlier AS (
    SELECT courier_id, (first_day + INTERVAL 1 MONTH)::DATE AS first_day, tier_percent FROM tiers
)
SELECT year(first_day)::SMALLINT AS settlement_year, month(first_day)::SMALLINT AS settlement_month,
    coalesce(earlier.tier_percent, 0) AS from_tier, coalesce(tiers.tier_percent, 0) AS to_tier, count(*) AS couriers
FROM tiers FULL JOIN earlier USING (courier_id, first_day)
WHERE first_day IN (SELECT first_day FROM tiers)
GROUP BY ALL
