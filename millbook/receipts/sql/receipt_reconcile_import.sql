-- The statuses of sent events and their lines after the host's import.
-- uses: event_lines
WITH sent AS (
    SELECT *, receipt_header.import_error IS NOT NULL OR event_id IN (
        SELECT event_id FROM event_lines WHERE status = 'P' AND import_error IS NOT NULL) AS refused
    FROM receipt_events WHERE status = 'P'
)
SELECT event_id, 0 AS line_pos, CASE WHEN refused THEN 'E' ELSE 'I' END AS new_status,
       CASE WHEN refused THEN coalesce(attempts, 0) + 1 ELSE attempts END AS attempts,
       receipt_header.import_error AS error
FROM sent
UNION ALL
SELECT event_id, line_pos, CASE WHEN coalesce(import_error, header_error) IS NULL THEN 'I' ELSE 'E' END, NULL,
       coalesce(import_error, header_error)
FROM event_lines WHERE event_status = 'P' AND status = 'P'
UNION ALL
SELECT event_id, line_pos, status, NULL, NULL FROM event_lines WHERE event_status = 'P' AND status IS DISTINCT FROM 'P'
