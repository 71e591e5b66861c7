-- Labor, overhead and yield loss earned from January to May 2024.
-- uses: typed_txns, marked_lines
WITH txns AS (
    SELECT txn_id, org_code, item_form, item_number, batch_id, quantity, process_enabled
    FROM typed_txns t JOIN orgs USING (org_id) JOIN org_items USING (item_id, org_id)
    WHERE txn_class IN ('WIP COMP', 'WIP ISSUE') AND batch_id IS NOT NULL
      AND txn_ts::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-05-31'
      AND (process_enabled = 'Y' OR EXISTS (
          SELECT 1 FROM item_costs c
          WHERE c.item_id = t.item_id AND c.org_id = t.org_id AND cost_kind = 'DISCRETE' AND resource_code IS NOT NULL))
), amounts AS (
    SELECT txn_id, cost_class AS kind, sum(base_value) AS amount, min(account_text) AS account
    FROM marked_lines JOIN txns USING (txn_id)
    WHERE process_enabled = 'Y' AND valuation_type = 'STD' AND line_type = 'IVA' GROUP BY ALL
    UNION ALL
    SELECT txn_id, CASE element_id WHEN 3 THEN 'RES_COST' WHEN 5 THEN 'RES_OH' END, -sum(base_value), min(account_text)
    FROM marked_lines JOIN txns USING (txn_id)
    WHERE process_enabled = 'N' AND costing = 'DISCRETE' AND is_stock GROUP BY ALL
)
SELECT t.* EXCLUDE (process_enabled), l.amount AS labor, l.account AS labor_account,
       coalesce(o.amount, 0) AS overhead, o.account AS overhead_account, labor + overhead AS total_loh,
       coalesce(y.amount, 0) AS yield_loss, y.account AS yield_account, total_loh + yield_loss AS total_earned
FROM txns t
JOIN amounts l ON l.txn_id = t.txn_id AND l.kind = 'RES_COST'
LEFT JOIN amounts o ON o.txn_id = t.txn_id AND o.kind = 'RES_OH'
LEFT JOIN amounts y ON y.txn_id = t.txn_id AND y.kind = 'YIELD_RES'
WHERE l.amount <> 0 AND coalesce(y.amount, 1) <> 0
  AND (o.amount <> 0 OR (o.amount IS NULL AND process_enabled = 'N'))
