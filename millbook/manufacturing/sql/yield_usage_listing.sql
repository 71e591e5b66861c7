-- Each signed-off batch's issues, completions and variances, with the names that people know.
-- uses: yield_usage_variance
WITH sections AS (
    SELECT 'ACTIVITY' AS section, a.*, txn_ts, type_name, org_id, producing_org, uom
    FROM batch_wip_activity a JOIN typed_txns USING (txn_id)
    UNION ALL BY NAME
    SELECT 'VARIANCE' AS section, v.*, 'BATCH COMP' AS txn_class, completed_ts AS txn_ts, org_id, batch_complete
    FROM yield_usage_variance v JOIN batch_yield USING (batch_id, item_id)
)
SELECT batch_id, section, txn_id, txn_ts, txn_class, type_name, org_code, producing_org, item_id, item_number, s.uom,
       quantity, amount, wip_account, batch_complete, yield_qty, batch_size, unit_cost, status, total_difference,
       yield_var, usage_var
FROM sections s LEFT JOIN orgs USING (org_id) LEFT JOIN org_items USING (item_id, org_id)
