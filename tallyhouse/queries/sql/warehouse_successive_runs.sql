WITH run_pages AS (
    SELECT *,
        CASE WHEN min(polled_at) OVER scan < '2024-09-10' THEN 1
             WHEN min(polled_at) OVER scan < '2024-09-20' THEN 2
             ELSE 3 END AS run
    FROM api_pages
    WINDOW scan AS (PARTITION BY collection, poll_id)
), this_run AS (
    SELECT 0 AS run
)
SELECT * FROM (${next_run.staged.facts_of_run})
UNION ALL SELECT * FROM (${next_run.staged.loaded.next_run.staged.facts_of_run})
UNION ALL SELECT * FROM (${next_run.staged.loaded.next_run.staged.loaded.next_run.staged.facts_of_run})
