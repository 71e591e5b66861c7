-- Every event: whether it is retired, has any error, and is selected and accepted by a run on new receipts.
-- uses: dedupe_receipts, validate_receipt_headers, validate_receipt_lines
SELECT *, selected AND NOT faulty AS accepted FROM (
    SELECT *, (event_type = 'RECEIPT' AND len(receipt_lines) > 0 AND status = 'U' AND receipt_header.status = 'U'
               AND NOT retired) IS TRUE AS selected
    FROM (SELECT *, event_id IN (SELECT event_id FROM dedupe_receipts WHERE reason IS NOT NULL) AS retired,
                 event_id IN (SELECT event_id FROM validate_receipt_headers WHERE len(errors) > 0
                              UNION SELECT event_id FROM validate_receipt_lines WHERE len(errors) > 0) AS faulty
          FROM receipt_events))
