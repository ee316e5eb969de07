-- The known fields of each JSON object, side by side.
SELECT payload,
    max(as_text) FILTER (field_name = '_id') AS member_text,
    max(as_key) FILTER (field_name = '_id') AS member_key,
    max(as_text) FILTER (field_name = 'name') AS name,
    max(as_text) FILTER (field_name = 'order_id') AS order_key,
    max(as_key) FILTER (field_name = 'order_id') AS usable_order_key,
    max(as_text) FILTER (field_name = 'courier_id') AS courier_key,
    max(as_text) FILTER (field_name = 'address') AS address,
    max(as_text) FILTER (field_name = 'order_ts') AS order_ts_text,
    max(as_time) FILTER (field_name = 'order_ts') AS order_ts,
    max(as_time) FILTER (field_name = 'delivery_ts') AS delivery_ts,
    max(as_amount) FILTER (field_name = 'sum') AS order_sum,
    max(as_amount) FILTER (field_name = 'tip_sum') AS tip_sum,
    max(as_rating) FILTER (field_name = 'rate') AS rating,
    max(as_time) FILTER (field_name = 'update_ts') AS logged_ts,
    max(try_cast(regexp_extract(as_text, '^-?\d+$') AS BIGINT)) FILTER (field_name = 'max_id') AS logged_id,
    string_agg(field_name, ',' ORDER BY field_name) FILTER (as_text IS NOT NULL AND (
        field_name IN ('order_ts', 'delivery_ts') AND as_time IS NULL
        OR field_name IN ('sum', 'tip_sum') AND as_amount IS NULL
        OR field_name = 'rate' AND as_rating IS NULL
    )) AS bad_fields
FROM json_objects LEFT JOIN json_fields USING (payload)
GROUP BY payload
