-- Counts this_run up, and lands that run's share of run_pages.
WITH this_run AS (
    SELECT run + 1 AS run FROM this_run
), api_pages AS (
    SELECT * EXCLUDE (run) FROM run_pages WHERE run = (SELECT run FROM this_run)
)
SELECT * FROM (${then})
