-- Deliveries at the revision of their landed cost.
-- uses: priced_shipments
SELECT rcv_txn_id, po_num, vendor_name, item_id, quantity,
       round((landed_cost - prior_landed_cost)::DECIMAL(38, 6) * quantity, 2)::DECIMAL(38, 2) AS landed_variance
FROM receipt_history LEFT JOIN priced_shipments USING (shipment_id)
WHERE txn_type = 'DELIVER' AND landed_cost IS NOT NULL
