-- The rejected staging rows, trimmed.
WITH trimmed AS (
    SELECT source_header_id, transaction_quantity, transaction_date, nullif(trim(COLUMNS(
        '_segment|_code$|_warehouse$|^error_description$|^transaction_uom$'), ' '), '')
    FROM inv_staging WHERE status_flag = 'ERROR'
)
SELECT source_header_id, error_description, source_code, item_segment1 AS item_number, transaction_quantity,
       transaction_uom, transaction_date, reason_code, transaction_code, source_warehouse, dest_warehouse,
       dsp_segment1 AS legacy_type, dsp_segment3 AS producing_org, dsp_segment4 AS legacy_reason,
       dst_segment1 AS sending_warehouse, dst_segment2 AS receiving_warehouse, dst_segment5 AS pallet
FROM trimmed
