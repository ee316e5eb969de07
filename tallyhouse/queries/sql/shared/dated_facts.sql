-- Every fact with its period and its matched order.
SELECT f.*, o.id IS NOT NULL AS has_order, order_key, order_ts, o.sum AS order_sum,
    year(delivery_ts - INTERVAL 10 DAY)::SMALLINT AS settlement_year,
    month(delivery_ts - INTERVAL 10 DAY)::SMALLINT AS settlement_month,
    coalesce(strftime(delivery_ts - INTERVAL 10 DAY, '%Y-%m'), 'none') AS settlement_period
FROM fct_order_deliveries f LEFT JOIN dm_orders o ON order_id = o.id
