WITH RECURSIVE ties AS (
    SELECT courier_id, address
    FROM fct_order_deliveries
    JOIN (SELECT courier_id, count(*) AS workload FROM fct_order_deliveries GROUP BY ALL) USING (courier_id)
    WHERE rating = 5 AND address <> ''
    GROUP BY courier_id, address, workload
    HAVING count(*) >= 3 AND 20 * count(*) >= workload
), reach(courier_id, reached) AS (
    SELECT courier_id, courier_id FROM ties
    UNION
    SELECT reach.courier_id, far.courier_id
    FROM reach JOIN ties near ON near.courier_id = reached JOIN ties far USING (address)
)
SELECT courier_id, min(reached) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM ties WHERE ties.courier_id = reach.courier_id) AS tied_addresses
FROM reach
GROUP BY courier_id
HAVING count(*) > 1
