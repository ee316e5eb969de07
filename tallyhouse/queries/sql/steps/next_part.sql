-- Counts this_run up, and gives that run its share of run_pages and of run_cursors.
WITH this_run AS (
    SELECT run + 1 AS run FROM this_run
), api_pages AS (
    SELECT * EXCLUDE (run) FROM run_pages WHERE run = (SELECT run FROM this_run)
), stg_cursors AS (
    SELECT * EXCLUDE (run) FROM run_cursors WHERE run = (SELECT run FROM this_run)
)
SELECT * FROM (${then})
