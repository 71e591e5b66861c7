-- The receiving transactions of February to May 2024.
-- uses: priced_shipments
SELECT rcv_txn_id, txn_ts, txn_type, h.destination_type, receipt_num, org_code, item_number, vendor_name,
       po_num, line_num, release_num, shipment_num, quantity, s.uom
FROM receipt_history h
LEFT JOIN priced_shipments s USING (shipment_id)
LEFT JOIN orgs o ON o.org_id = ship_to_org_id
LEFT JOIN org_items i ON i.item_id = s.item_id AND i.org_id = ship_to_org_id
WHERE txn_ts::DATE BETWEEN DATE '2024-02-01' AND DATE '2024-05-31'
