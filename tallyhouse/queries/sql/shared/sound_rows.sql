-- The staged rows with a sound payload, and its fields.
SELECT * FROM staged_rows JOIN payload_values ON object_value = payload WHERE bad_fields IS NULL
