WITH steps(tier_percent, next_percent, bound) AS (VALUES (5, 7, 4.0), (7, 8, 4.5), (8, 10, 4.9))
SELECT courier_id, settlement_year, settlement_month, ratings, rate_avg, tier_percent, next_percent,
    ceil(((bound * ratings - points) * 10)::BIGINT / ((5 - bound) * 10)::BIGINT)::BIGINT AS top_ratings_needed,
    (total * (next_percent - tier_percent) * 0.01)::DECIMAL(24,2) AS gain
FROM closed_ledger JOIN steps USING (tier_percent)
