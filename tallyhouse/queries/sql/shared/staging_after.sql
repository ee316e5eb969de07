-- All staged rows after a staging run.
WITH winners AS (
    SELECT *, min(arrival) OVER versions AS first_arrival, count(*) OVER versions AS merged
    FROM counting_documents
    WINDOW versions AS (PARTITION BY collection, object_id)
    QUALIFY arrival = max(arrival) OVER versions
)
SELECT collection, object_id,
    coalesce(
        s.id,
        coalesce(max(s.id) OVER (PARTITION BY collection), 0)
            + row_number() OVER (PARTITION BY collection, s.id ORDER BY first_arrival)
    ) AS id,
    CASE WHEN merged IS NULL THEN 'kept' WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    if(merged IS NULL, s.object_value, document) AS object_value,
    if(merged IS NULL, s.update_ts, w.update_ts) AS update_ts,
    poll_id, page_offset, doc_position,
    coalesce(merged, 0) AS documents_merged
FROM staged_rows s FULL JOIN winners w USING (collection, object_id)
