SELECT layer, workflow_key, count(*) AS entries,
    coalesce(max(logged_ts), '1980-01-01') AS cursor_ts,
    coalesce(max(logged_id), 0) AS cursor_id
FROM (SELECT 'stg' AS layer, * FROM stg_cursors UNION ALL SELECT 'dds', * FROM dds_cursors)
LEFT JOIN payload_values ON workflow_settings = payload
WHERE workflow_key IS NOT NULL
GROUP BY ALL
