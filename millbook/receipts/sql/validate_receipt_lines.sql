-- The rules that each pending line breaks on 2024-06-30.
-- uses: check_receipt_corrections, period_costs, legacy_days
WITH units AS (
    SELECT DISTINCT unnest([lower(code), lower(description)]) AS unit FROM lookups
    WHERE lookup_type = 'UOM' AND (end_date < DATE '2024-06-30') IS NOT TRUE
), active AS (
    SELECT item_id FROM org_items JOIN orgs USING (org_id)
    WHERE org_id = master_org_id AND enabled = 'Y'
      AND (start_date > DATE '2024-06-30' OR end_date < DATE '2024-06-30') IS NOT TRUE
)
SELECT event_id, line_pos, list_filter(
    [CASE WHEN record_id IS NULL THEN 'RECORD_ID' END,
     CASE WHEN txn_type IS NULL THEN 'TYPE' END,
     CASE WHEN period_status IS DISTINCT FROM 'Open' THEN 'PERIOD' END,
     CASE WHEN unit IS NULL THEN 'UOM' END]
    || CASE WHEN outcome <> 'MATCHED' THEN ['ORDER'] ELSE
    [CASE WHEN m.item_id IS NOT NULL AND a.item_id IS NULL THEN 'ITEM' END,
     CASE WHEN m.item_id IS NULL AND s.category IS NULL THEN 'CATEGORY' END,
     CASE WHEN txn_type IN ('RECEIVE', 'DELIVER') AND (quantity > 0) IS NOT TRUE THEN 'QUANTITY' END,
     CASE WHEN txn_type = 'CORRECT' AND verdict <> 'OK' THEN 'CORRECTION' END,
     CASE WHEN m.item_id IS NOT NULL AND i.item_id IS NULL THEN 'ITEM_ORG' END,
     CASE WHEN i.stocked = 'Y' AND coalesce(accounting_cost, 0) = 0 THEN 'COST' END] END,
    lambda rule: rule IS NOT NULL) AS errors
FROM match_receipts_to_po m
JOIN event_lines l USING (event_id, line_pos)
LEFT JOIN check_receipt_corrections USING (event_id, line_pos)
LEFT JOIN po_shipments s ON s.shipment_id = m.shipment_id
LEFT JOIN legacy_days ON spelling = upper(txn_date)
LEFT JOIN periods p ON day BETWEEN p.start_date AND p.end_date
LEFT JOIN units ON unit = lower(l.uom)
LEFT JOIN active a ON a.item_id = m.item_id
LEFT JOIN org_items i ON i.item_id = m.item_id AND i.org_id = m.ship_to_org_id
LEFT JOIN period_costs c ON c.item_id = m.item_id AND c.org_id = m.ship_to_org_id AND c.period_code = p.period_code
