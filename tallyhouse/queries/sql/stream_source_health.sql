SELECT collection, date_trunc('hour', polled_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (http_status = 200 AND documents IS NULL) AS malformed,
    coalesce(sum(documents), 0)::BIGINT AS documents
FROM landed_pages
GROUP BY ALL
