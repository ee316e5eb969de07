SELECT delivery_key, delivery_ts, tip_sum, rating, address, order_key, order_ts, order_sum,
    c.object_id AS courier_key, c.name AS courier_name, r.name AS restaurant_name, settlement_year, settlement_month
FROM dated_facts
LEFT JOIN dm_couriers c ON courier_id = c.id
LEFT JOIN dm_restaurants r ON restaurant_id = r.id
