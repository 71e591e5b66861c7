-- Each matched correction against what was delivered.
-- uses: match_receipts_to_po
SELECT *, CASE WHEN net_delivered IS NULL THEN 'NO_PARENT' WHEN net_delivered < requested THEN 'TOO_LARGE'
               ELSE 'OK' END AS verdict
FROM (SELECT event_id, line_pos, shipment_id, abs(coalesce(quantity, 0)) AS requested,
             (SELECT sum(h.quantity) FROM receipt_history h
              WHERE h.shipment_id = m.shipment_id AND h.txn_type IN ('DELIVER', 'CORRECT')
                AND h.destination_type IN ('EXPENSE', 'INVENTORY')) AS net_delivered
      FROM match_receipts_to_po m JOIN event_lines USING (event_id, line_pos)
      WHERE outcome = 'MATCHED' AND txn_type = 'CORRECT')
