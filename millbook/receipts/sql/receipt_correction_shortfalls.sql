-- Corrections that pass their own check but can't draw all that they ask for.
-- uses: allocate_receipt_corrections
SELECT event_id, line_pos, c.shipment_id, requested,
       (-coalesce(sum(quantity) FILTER (parent_type = 'DELIVER'), 0))::DECIMAL(18, 3) AS drawn,
       (requested - drawn)::DECIMAL(18, 3) AS shortfall
FROM check_receipt_corrections c LEFT JOIN allocate_receipt_corrections USING (event_id, line_pos)
WHERE verdict = 'OK'
GROUP BY event_id, line_pos, c.shipment_id, requested HAVING drawn < requested
