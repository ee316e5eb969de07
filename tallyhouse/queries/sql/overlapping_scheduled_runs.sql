WITH early_pages AS (
    SELECT * FROM api_pages WHERE polled_at < '2024-09-16'
)
SELECT 1 AS tick, * FROM ledger_by_key
UNION ALL SELECT 2, * FROM (${loaded.ledger_by_key})
UNION ALL SELECT 3, * FROM (${loaded.in_two_parts.next_part.staged.next_part.staged.next_part.warehouse_refresh})
