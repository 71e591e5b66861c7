-- Events without header or lines, and headers or lines without a receipt event.
-- uses: event_lines
SELECT event_id, 'NO_HEADER' AS problem, 0 AS line_pos, status AS old_status FROM receipt_events
WHERE event_type = 'RECEIPT' AND status <> 'E' AND receipt_header IS NULL
UNION ALL
SELECT event_id, 'NO_LINES', 0, status FROM receipt_events
WHERE event_type = 'RECEIPT' AND status <> 'E' AND event_id NOT IN (SELECT event_id FROM event_lines)
UNION ALL
SELECT event_id, 'HEADER_WITHOUT_EVENT', 0, receipt_header.status FROM receipt_events
WHERE event_type IS DISTINCT FROM 'RECEIPT' AND receipt_header.status <> 'E'
UNION ALL
SELECT event_id, 'LINE_WITHOUT_EVENT', line_pos, status FROM event_lines
WHERE event_type IS DISTINCT FROM 'RECEIPT' AND status <> 'E'
