-- How deep each pending line gets into its order.
-- uses: event_lines
WITH pairs AS (
    SELECT event_id, line_pos, shipment_id,
           CASE WHEN shipment_id IS NULL THEN 1
                WHEN (s.line_num = l.line_num) IS NOT TRUE THEN 2
                WHEN po_type = 'BLANKET'
                     AND (s.release_num = l.release_num AND release_approval = 'APPROVED') IS NOT TRUE THEN 3
                WHEN (s.shipment_num = l.shipment_num) IS NOT TRUE THEN 4
                ELSE 5 END AS depth
    FROM event_lines l LEFT JOIN po_shipments s ON s.po_num = l.po_num AND approval = 'APPROVED'
     AND po_type = CASE WHEN coalesce(l.release_num, 0) = 0 THEN 'STANDARD' ELSE 'BLANKET' END
    WHERE pending
), outcomes AS (
    SELECT event_id, line_pos, arg_max(shipment_id, depth) AS best,
           CASE WHEN count(*) FILTER (depth = 5) > 1 THEN 'AMBIGUOUS'
                ELSE ['NO_ORDER', 'NO_LINE', 'NO_RELEASE', 'NO_SHIPMENT', 'MATCHED'][max(depth)] END AS outcome
    FROM pairs GROUP BY ALL
)
SELECT event_id, line_pos, outcome, shipment_id, item_id, ship_to_org_id,
       CASE WHEN outcome = 'MATCHED'
            THEN coalesce(ordered_qty, 0)::DECIMAL(38, 3) - coalesce(received_qty, 0) END AS remaining_qty
FROM outcomes LEFT JOIN po_shipments ON shipment_id = CASE WHEN outcome = 'MATCHED' THEN best END
