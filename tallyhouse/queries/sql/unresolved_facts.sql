SELECT delivery_key,
    CASE WHEN courier_id IS NOT NULL THEN 'order' WHEN order_id IS NOT NULL THEN 'courier' ELSE 'both' END AS missing,
    settlement_year, settlement_month, if(order_id IS NULL, o.sum, f.order_sum) AS order_sum, tip_sum
FROM dated_facts f LEFT JOIN dm_orders o ON o.order_key = delivery_key
WHERE order_id IS NULL OR courier_id IS NULL
