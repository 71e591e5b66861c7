-- The rows left in the host's outbox after request 5165.
SELECT source_header_id, outbox.request_id, outbox.process_flag,
       nullif(trim(outbox.error_code, ' '), '') AS error_code, nullif(trim(outbox.error_text, ' '), '') AS error_text,
       nullif(trim(item_segment1, ' '), '') AS item_number, transaction_quantity, transaction_date
FROM inv_staging WHERE outbox.request_id > 5165
