-- Plans two staging runs from the raw layer, the first on early_pages. The second is stated as two in turn: the polls
-- that had begun by then, from the cursor that they began at, and the later ones, from where the first run left it.
WITH run_pages AS (
    SELECT *, 1 AS run FROM early_pages
    UNION ALL
    SELECT *, if(poll_id <= (SELECT max(poll_id) FROM early_pages WHERE collection = 'deliveries'), 2, 3) FROM api_pages
), run_cursors AS (
    SELECT *, unnest([1, 2]) AS run FROM stg_cursors
    UNION ALL
    SELECT *, 3 FROM (WITH api_pages AS (SELECT * FROM early_pages) SELECT * FROM (${staged.staging_cursor_log}))
), this_run AS (
    SELECT 0 AS run
)
SELECT * FROM (${then})
