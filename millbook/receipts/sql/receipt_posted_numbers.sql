-- Imported events with the number that the host posted them under.
-- uses: receipt_reconcile_import
SELECT event_id, e.receipt_header.receipt_num,
       (SELECT min(h.receipt_num) FROM receipt_history h
        WHERE h.legacy_receipt_num = e.receipt_header.receipt_num) AS posted_receipt_num
FROM receipt_events e JOIN receipt_reconcile_import USING (event_id)
WHERE line_pos = 0 AND new_status = 'I'
