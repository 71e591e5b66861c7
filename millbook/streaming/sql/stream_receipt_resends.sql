-- The register of receipt line keys over all events.
-- uses: event_lines
WITH counted AS (
    SELECT *, (event_status = 'I' AND header_status = 'I' AND status = 'I') IS TRUE AS done
    FROM event_lines
    WHERE event_status IN ('U', 'E', 'I') AND status IN ('U', 'E', 'I')
      AND receipt_num IS NOT NULL AND po_num IS NOT NULL AND line_num IS NOT NULL AND shipment_num IS NOT NULL
)
SELECT receipt_num, po_num, line_num, shipment_num, count(DISTINCT event_id) AS copies, bool_or(done) AS imported,
       last(event_id ORDER BY done, event_id) AS kept_event_id
FROM counted GROUP BY ALL
