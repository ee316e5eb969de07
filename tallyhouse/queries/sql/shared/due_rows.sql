-- The sound staged rows that lie beyond each detail table's cursor.
SELECT 'dm_couriers' AS table_name, * FROM sound_rows
WHERE collection = 'couriers' AND id > (SELECT couriers FROM load_cursors)
UNION ALL SELECT 'dm_restaurants', * FROM sound_rows
WHERE collection = 'restaurants' AND id > (SELECT restaurants FROM load_cursors)
UNION ALL SELECT 'dm_orders', * FROM sound_rows
WHERE collection = 'deliveries' AND order_ts > (SELECT orders FROM load_cursors)
UNION ALL SELECT 'fct_order_deliveries', * FROM sound_rows
WHERE collection = 'deliveries' AND delivery_ts > (SELECT facts FROM load_cursors)
