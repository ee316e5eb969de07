-- Every distinct JSON object in the warehouse, so that the rules for fields are stated only once.
SELECT payload
FROM (
    SELECT document AS payload FROM page_elements
    UNION SELECT object_value FROM stg_deliveries
    UNION SELECT object_value FROM stg_couriers
    UNION SELECT object_value FROM stg_restaurants
    UNION SELECT workflow_settings FROM stg_cursors
    UNION SELECT workflow_settings FROM dds_cursors
)
WHERE try(json_type(payload)) = 'OBJECT'
