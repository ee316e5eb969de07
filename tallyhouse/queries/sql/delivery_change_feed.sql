WITH versions AS (
    SELECT object_id, arrival, row_number() OVER history AS version_no, polled_at,
        lag(order_sum) OVER history AS old_sum, order_sum AS new_sum,
        lag(tip_sum) OVER history AS old_tip_sum, tip_sum AS new_tip_sum,
        lag(rating) OVER history AS old_rating, rating AS new_rating
    FROM confirmed_deliveries
    WHERE bad_fields IS NULL
    WINDOW history AS (PARTITION BY object_id ORDER BY arrival)
)
SELECT object_id, (row_number() OVER (PARTITION BY object_id ORDER BY arrival))::INTEGER AS change_no,
    * EXCLUDE (object_id, arrival, version_no)
FROM versions
WHERE version_no > 1 AND (
    old_sum IS DISTINCT FROM new_sum OR old_tip_sum IS DISTINCT FROM new_tip_sum
    OR old_rating IS DISTINCT FROM new_rating
)
