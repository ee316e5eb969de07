WITH marked AS (
    SELECT s.*, documents, page_offset,
        page_offset < stop_offset AND page_offset >= 0 AND page_offset % 50 = 0 AS stepped
    FROM scan_stops s JOIN landed_pages USING (collection, poll_id)
)
SELECT collection, poll_id, outcome, stop_offset, http_status,
    coalesce(sum(documents) FILTER (stepped), 0)::BIGINT AS documents_read,
    if(outcome = 'complete', documents_read, 0) AS documents_confirmed,
    count(*) FILTER (NOT stepped AND page_offset <> stop_offset) AS ignored_pages
FROM marked
GROUP BY collection, poll_id, outcome, stop_offset, http_status
