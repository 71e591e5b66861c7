-- Refused headers as fixed-width lines.
SELECT event_id,
       rpad(event_id::VARCHAR, 20, ' ') || rpad(coalesce(receipt_header.vendor_num, ''), 15, ' ')
       || rpad(coalesce(receipt_header.receipt_num, ''), 15, ' ')
       || rpad(coalesce(receipt_header.shipment_ref, ''), 68, ' ')
       || rpad(coalesce(attempts::VARCHAR, ''), 10, ' ') || receipt_header.import_error AS report_line
FROM receipt_events WHERE status = 'P' AND receipt_header.import_error IS NOT NULL
