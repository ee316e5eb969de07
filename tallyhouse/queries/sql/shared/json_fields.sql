-- The last value of each top-level field, read as text, time, amount, rating and key.
WITH members AS (
    SELECT payload, member.key AS field_name, member.value ->> '$' AS as_text,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
             WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(member.type) END AS json_type
    FROM json_objects, json_each(payload) AS member
    QUALIFY row_number() OVER (PARTITION BY payload, member.key ORDER BY member.id DESC) = 1
)
SELECT *,
    try_cast(regexp_extract(
        as_text, '^(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$', 1
    ) AS TIMESTAMP) AS as_time,
    try_cast(regexp_extract(as_text, '^ *(-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DECIMAL(14,2)) AS as_amount,
    try_cast(as_amount AS DECIMAL(2,1)) AS as_rating,
    CASE WHEN json_type = 'string' OR regexp_full_match(as_text, '-?\d+') THEN as_text END AS as_key
FROM members
