-- Resends among new events, and then against failed and imported ones.
-- uses: event_lines
WITH events AS (
    SELECT event_id, receipt_header.receipt_num, status FROM receipt_events
), sharing AS (
    SELECT receipt_num, max(a.event_id) AS keeper
    FROM event_lines a JOIN event_lines b USING (receipt_num, po_num, line_num, shipment_num)
    WHERE a.event_status = 'U' AND b.event_status = 'U' AND a.event_id <> b.event_id
    GROUP BY ALL
), new_copies AS (
    SELECT event_id FROM events JOIN sharing USING (receipt_num) WHERE status = 'U' AND event_id <> keeper
), counting AS (
    SELECT * FROM event_lines ANTI JOIN new_copies USING (event_id)
    WHERE event_status IN ('U', 'E', 'I') AND status IN ('U', 'E', 'I')
), contested AS (
    SELECT receipt_num, max(a.event_id) AS keeper,
           bool_or(a.event_status = 'I' AND a.header_status = 'I' AND a.status = 'I') AS imported
    FROM counting a JOIN counting b USING (receipt_num, po_num, line_num, shipment_num)
    WHERE a.event_id <> b.event_id AND (a.event_status <> 'I' OR b.event_status <> 'I')
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN event_id IN (SELECT event_id FROM new_copies) THEN 'NEW_COPY'
                   WHEN imported THEN 'IMPORTED_COPY'
                   WHEN event_id <> keeper THEN 'LATER_COPY' END AS reason
    FROM events LEFT JOIN contested USING (receipt_num) WHERE status IN ('U', 'E')
)
SELECT event_id, receipt_num, CASE WHEN reason IS NULL THEN status ELSE 'G' END AS new_status, reason FROM judged
