-- What all acceptable corrections draw from earlier deliveries.
-- uses: correction_draws
SELECT event_id, line_pos, delivery_txn_id, parent_type, parent_txn_id, shipment_id, quantity
FROM correction_draws WHERE scope = 'all'
