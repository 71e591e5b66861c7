-- The line outbox of a run on new receipts.
-- uses: correction_draws
WITH areas AS (
    SELECT item_id, max(k.description) AS area
    FROM org_items JOIN orgs USING (org_id)
    JOIN lookups k ON lookup_type = 'SUBINV' AND lower(code) = lower(catalog_group)
    WHERE org_id = master_org_id GROUP BY ALL HAVING count(*) = 1
)
SELECT event_id, line_pos, NULL::BIGINT AS parent_txn_id, 'RECEIVE' AS txn_type, shipment_id, quantity,
       CASE WHEN m.item_id IS NULL THEN 'EXPENSE' ELSE 'INVENTORY' END AS destination_type,
       CASE WHEN m.item_id IS NULL THEN NULL WHEN a.item_id IS NULL THEN 'RAW MTL' ELSE area END AS subinventory
FROM match_receipts_to_po m JOIN event_lines l USING (event_id, line_pos) JOIN judged_events USING (event_id)
LEFT JOIN areas a ON a.item_id = m.item_id
WHERE accepted AND l.txn_type IN ('RECEIVE', 'DELIVER')
UNION ALL
SELECT event_id, line_pos, parent_txn_id, 'CORRECT', shipment_id, quantity, NULL, NULL
FROM correction_draws WHERE scope = 'accepted'
