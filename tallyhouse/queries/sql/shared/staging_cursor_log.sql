-- The staging layer's log, to be read after some steps.
SELECT * FROM stg_cursors
