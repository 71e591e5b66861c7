-- Batches that were never signed off.
-- uses: typed_txns, marked_lines
SELECT batch_id,
       count(DISTINCT t.txn_id) FILTER (txn_class = 'WIP ISSUE') AS issues,
       count(DISTINCT t.txn_id) FILTER (txn_class = 'WIP COMP') AS completions,
       count(*) FILTER (line_id IS NULL) AS uncosted, -coalesce(sum(base_value), 0) AS wip_value,
       max(txn_ts) AS last_ts, (DATE '2024-06-30' - max(txn_ts)::DATE)::INTEGER AS idle_days
FROM typed_txns t LEFT JOIN marked_lines l ON l.txn_id = t.txn_id AND is_stock
WHERE batch_id IS NOT NULL AND txn_class IN ('WIP ISSUE', 'WIP COMP', 'BATCH COMP')
GROUP BY batch_id HAVING NOT bool_or(txn_class = 'BATCH COMP')
