SELECT delivery_key, id, order_id, order_id IS NOT NULL AS has_order, courier_id, delivery_ts, tip_sum, rating,
    address, restaurant_id, is_new
FROM (SELECT *, false AS is_new FROM fct_order_deliveries UNION ALL SELECT *, true FROM new_facts)
