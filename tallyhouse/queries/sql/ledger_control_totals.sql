SELECT settlement_period,
    CASE WHEN delivery_ts IS NULL THEN 'no_time'
         WHEN c.id IS NULL THEN 'no_courier'
         WHEN NOT has_order THEN 'tips_only'
         ELSE 'paid' END AS treatment,
    count(*) AS facts,
    coalesce(sum(order_sum), 0)::DECIMAL(24,2) AS order_total,
    coalesce(sum(tip_sum), 0)::DECIMAL(24,2) AS tip_total
FROM dated_facts LEFT JOIN dm_couriers c ON courier_id = c.id
GROUP BY ALL
