-- Deliveries to stock at order price against standard cost.
-- uses: priced_shipments, period_costs
SELECT rcv_txn_id, po_num, vendor_name, s.item_id, ship_to_org_id AS org_id, quantity, po_price,
       round(CASE WHEN process_enabled = 'Y' THEN coalesce(accounting_cost, 0) ELSE std_cost END, 5)::DECIMAL(18, 6)
           AS standard_cost,
       round((po_price - standard_cost + coalesce(unit_overhead, 0))::DECIMAL(38, 6) * quantity, 2)::DECIMAL(38, 2)
           AS price_variance
FROM receipt_history h
JOIN priced_shipments s USING (shipment_id)
LEFT JOIN orgs o ON o.org_id = ship_to_org_id
LEFT JOIN periods p ON txn_ts::DATE BETWEEN start_date AND end_date
LEFT JOIN period_costs c ON c.item_id = s.item_id AND c.org_id = ship_to_org_id AND c.period_code = p.period_code
WHERE h.txn_type = 'DELIVER' AND h.destination_type = 'INVENTORY' AND s.item_id IS NOT NULL
