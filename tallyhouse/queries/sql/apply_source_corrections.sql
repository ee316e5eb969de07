SELECT courier_id, later.courier_name, settlement_year, settlement_month,
    later.* EXCLUDE (courier_id, courier_name, settlement_year, settlement_month),
    CASE WHEN earlier.valid IS NULL THEN 'inserted'
         WHEN later.valid IS NULL THEN 'deleted'
         WHEN earlier IS DISTINCT FROM later THEN 'updated'
         ELSE 'kept' END AS action,
    earlier.courier_reward_sum AS previous_reward_sum
FROM courier_ledger earlier
FULL JOIN (${restated.courier_ledger}) later USING (courier_id, settlement_year, settlement_month)
