-- One unbroken run.
SELECT table_name, new.row_count, new.key_count, new.row_count - old.row_count AS added_rows, new.amount_total,
    new.cursor_ts
FROM table_summaries old JOIN (${staged.loaded.table_summaries}) new USING (table_name)
