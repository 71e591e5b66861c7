-- The rejects of a run that requeues failures, and what the host's outbox holds after request 5165.
-- uses: judged_staging
WITH messages(code, message) AS (VALUES
    ('ITEM_ORG', 'The item is not set up in the org of the source warehouse'),
    ('DEST_REQUIRED', 'An arrival needs a destination warehouse'),
    ('TYPE', 'Reason, code and status select no single transaction type'),
    ('QUANTITY', 'The quantity is negative'),
    ('PRODUCING_ORG', 'Production output needs a producing org'),
    ('SUBINVENTORY', 'The item''s catalog group has no single subinventory'),
    ('COST', 'The item has no cost in the source org on that day'),
    ('ACCOUNT', 'The reason has no account'),
    ('DEST_ORG', 'The destination warehouse belongs to no single org'),
    ('DEST_SUBINVENTORY', 'The item has no subinventory in the destination org'),
    ('DEST_COST', 'The item has no cost in the destination org on that day')
), extracted AS (
    SELECT 'STAGING' AS extract_name, source_header_id, array_to_string(errors, ';') AS error_codes,
           string_agg(message, '; ' ORDER BY list_position(errors, code)) AS error_description,
           NULL::BIGINT AS request_id, NULL::INTEGER AS process_flag, NULL::VARCHAR AS error_text
    FROM judged_staging JOIN messages ON list_contains(errors, code)
    GROUP BY source_header_id, errors
    UNION ALL
    SELECT 'OUTBOX', source_header_id, nullif(trim(outbox.error_code, ' '), ''), NULL, outbox.request_id,
           CASE WHEN outbox.process_flag = 3 THEN 1 ELSE outbox.process_flag END,
           nullif(trim(outbox.error_text, ' '), '')
    FROM inv_staging WHERE outbox.request_id > 5165
)
SELECT extracted.*, nullif(trim(item_segment1, ' '), '') AS item_number, transaction_quantity,
       nullif(trim(transaction_uom, ' '), '') AS transaction_uom, transaction_date,
       nullif(trim(transaction_reference, ' '), '') AS transaction_reference,
       nullif(trim(lot_number, ' '), '') AS lot_number, nullif(trim(reason_code, ' '), '') AS reason_code,
       nullif(trim(transaction_code, ' '), '') AS transaction_code,
       nullif(trim(source_warehouse, ' '), '') AS source_warehouse,
       nullif(trim(dest_warehouse, ' '), '') AS dest_warehouse
FROM extracted JOIN inv_staging USING (source_header_id)
