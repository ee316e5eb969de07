-- Walks each scan page by page, to the first offset that has no documents.
WITH RECURSIVE walk AS (
    SELECT DISTINCT collection, poll_id, 0::BIGINT AS page_offset FROM landed_pages
    UNION ALL
    SELECT collection, poll_id, page_offset + 50
    FROM walk JOIN landed_pages USING (collection, poll_id, page_offset)
    WHERE documents > 0
)
SELECT collection, poll_id, page_offset AS stop_offset, http_status,
    CASE WHEN polled_at IS NULL THEN 'missing_page'
         WHEN http_status IS NULL THEN 'no_response'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN documents IS NULL THEN 'bad_body'
         ELSE 'complete' END AS outcome
FROM (SELECT collection, poll_id, max(page_offset) AS page_offset FROM walk GROUP BY ALL)
LEFT JOIN landed_pages USING (collection, poll_id, page_offset)
