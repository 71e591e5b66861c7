-- The issues and completions of signed-off batches.
-- uses: batch_yield, marked_lines
SELECT t.txn_id, t.batch_id, t.item_id, txn_class, quantity,
       CASE WHEN txn_class = 'WIP COMP' THEN -abs(quantity::DECIMAL(38, 3) * unit_cost)
            ELSE (abs(coalesce(sum(base_value) FILTER (is_stock AND costing = 'PROCESS'), 0))
                  + coalesce(sum(abs(base_value)) FILTER (is_stock AND costing = 'DISCRETE'), 0))::DECIMAL(38, 9)
       END AS amount,
       min(account_text) FILTER (
           journal_status = 'F' AND account.segment4 = '13921' AND accounting_class IN ('IVA', 'OFFSET')) AS wip_account
FROM typed_txns t
LEFT JOIN batch_yield y ON y.batch_id = t.batch_id AND y.item_id = t.item_id
LEFT JOIN marked_lines l ON l.txn_id = t.txn_id
WHERE txn_class IN ('WIP ISSUE', 'WIP COMP') AND t.batch_id IN (SELECT batch_id FROM batch_yield)
GROUP BY t.txn_id, t.batch_id, t.item_id, txn_class, quantity, unit_cost
