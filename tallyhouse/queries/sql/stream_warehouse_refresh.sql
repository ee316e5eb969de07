WITH early_pages AS (
    SELECT * EXCLUDE (landed_at) FROM streamed_pages WHERE landed_at < '2024-09-16'
), api_pages AS (
    SELECT * EXCLUDE (landed_at) FROM streamed_pages
)
SELECT * FROM (${in_two_parts.next_part.staged.loaded.next_part.staged.next_part.warehouse_refresh})
