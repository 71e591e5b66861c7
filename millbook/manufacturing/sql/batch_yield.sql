-- Yield, size and cost of each batch product signed off from February to June 2024.
-- uses: typed_txns, period_costs
WITH kept AS (
    SELECT * FROM typed_txns
    WHERE txn_class = 'BATCH COMP' AND batch_id IS NOT NULL
      AND txn_ts::DATE BETWEEN DATE '2024-02-01' AND DATE '2024-06-30'
    QUALIFY rank() OVER (PARTITION BY batch_id, item_id, lot ORDER BY updated_ts DESC) = 1
), products AS (
    SELECT *, sum(quantity) OVER product AS yield_qty, sum(batch_size) OVER product AS planned
    FROM kept
    WINDOW product AS (PARTITION BY batch_id, item_id)
    QUALIFY txn_id = max(txn_id) OVER product
)
SELECT batch_id, p.item_id, p.org_id, txn_ts AS completed_ts, batch_complete, yield_qty, planned AS batch_size,
       coalesce(lower_cost, 0) AS unit_cost
FROM products p LEFT JOIN period_costs c
  ON c.item_id = p.item_id AND c.org_id = p.org_id AND c.period_code IS NOT DISTINCT FROM p.period_code
