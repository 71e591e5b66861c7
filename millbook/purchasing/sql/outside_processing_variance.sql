-- Outside work at order price against its standard rate.
-- uses: priced_shipments
SELECT rcv_txn_id, shipment_id, quantity, po_price,
       round(CASE WHEN wip.uom_type IS DISTINCT FROM 'ASSEMBLY' OR wip.usage_rate = 0 THEN wip.standard_rate
                  ELSE wip.standard_rate::DECIMAL(38, 6) * wip.usage_rate END, 5)::DECIMAL(18, 6) AS standard_cost,
       round((po_price - standard_cost)::DECIMAL(38, 6) * quantity, 2)::DECIMAL(38, 2) AS price_variance
FROM receipt_history JOIN priced_shipments USING (shipment_id)
WHERE wip.standard_rate_flag = 1 AND wip.txn_type = 3 AND list_contains(wip.line_types, 6)
