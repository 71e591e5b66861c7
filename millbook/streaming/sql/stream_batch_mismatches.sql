-- Each batch's completed quantity against its latest sign-offs, over all movements.
-- uses: typed_txns
WITH counted AS (
    SELECT * FROM typed_txns WHERE batch_id IS NOT NULL AND txn_class IN ('WIP COMP', 'BATCH COMP')
    QUALIFY txn_class = 'WIP COMP' OR updated_ts = max(updated_ts) OVER (PARTITION BY batch_id, item_id, lot, txn_class)
)
SELECT batch_id, coalesce(sum(quantity) FILTER (txn_class = 'WIP COMP'), 0) AS completed_qty,
       sum(quantity) FILTER (txn_class = 'BATCH COMP') AS yield_qty,
       CASE WHEN yield_qty IS NULL THEN 'UNSIGNED' WHEN yield_qty <> completed_qty THEN 'MISMATCH'
            ELSE 'BALANCED' END AS state
FROM counted GROUP BY batch_id
