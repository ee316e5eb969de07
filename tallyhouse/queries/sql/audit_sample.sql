SELECT delivery_key, courier_id, settlement_year, settlement_month,
    (row_number() OVER (one_period ORDER BY sha256('audit:' || delivery_key)))::INTEGER AS draw_no,
    count(*) OVER one_period AS group_size,
    group_size / least(group_size, 3) AS weight
FROM ledger_facts
WINDOW one_period AS (PARTITION BY courier_id, settlement_period)
QUALIFY draw_no <= 3
