-- A merge of the source's corrections.
WITH dm_orders AS (
    SELECT * FROM corrected_orders
), fct_order_deliveries AS (
    SELECT * FROM corrected_facts
)
SELECT * FROM (${then})
