-- The last working day of each courier period, with its unrounded values.
SELECT * FROM accrued_ledger
QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY courier_id, settlement_year, settlement_month)
