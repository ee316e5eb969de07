SELECT delivery_key, delivery_ts, tip_sum, rating, address, order_ts, o.sum AS order_sum,
    courier_id, c.name AS courier_name, restaurant_id, r.name AS restaurant_name
FROM new_facts
LEFT JOIN orders_after o ON order_id = o.id
LEFT JOIN load_dim_couriers c ON courier_id = c.id
LEFT JOIN load_dim_restaurants r ON restaurant_id = r.id
