SELECT object_id,
    coalesce(
        s.id,
        (SELECT coalesce(max(id), 0) FROM stg_deliveries) + row_number() OVER (PARTITION BY s.id ORDER BY first_arrival)
    ) AS id,
    s.id IS NULL AS is_new
FROM (SELECT object_id, min(arrival) AS first_arrival FROM confirmed_deliveries GROUP BY ALL)
LEFT JOIN stg_deliveries s USING (object_id)
