-- Receiving by org, supplier, item, type and destination.
-- uses: priced_shipments
SELECT org_code, vendor_num, item_id, txn_type, h.destination_type, count(*) AS txns,
       count(DISTINCT receipt_num) AS receipts, coalesce(sum(quantity), 0) AS quantity,
       coalesce(sum(h.quantity::DECIMAL(38, 3) * po_price), 0) AS base_amount,
       min(txn_ts) AS first_ts, max(txn_ts) AS last_ts
FROM receipt_history h LEFT JOIN priced_shipments USING (shipment_id) LEFT JOIN orgs ON org_id = ship_to_org_id
GROUP BY ALL
