-- New and failed staging rows, trimmed, with all that is looked up for them.
WITH staged AS (
    SELECT source_header_id, transaction_quantity, transaction_date, upper(status_flag) = 'NEW' AS is_new,
           nullif(trim(COLUMNS(['item_segment1', 'dsp_segment3', 'dst_segment5', 'batch_complete', 'reason_code',
                                'batch_completion_date', 'transaction_code', 'status_code', 'source_warehouse',
                                'dest_warehouse']), ' '), '')
    FROM inv_staging WHERE upper(status_flag) = 'NEW' OR status_flag = 'ERROR'
), caseless AS (
    SELECT lookup_type, lower(code) AS code, max(description) AS target FROM lookups GROUP BY ALL HAVING count(*) = 1
), warehouses AS (
    SELECT code, org_id FROM caseless JOIN orgs ON org_code = target WHERE lookup_type = 'WAREHOUSE'
), items AS (
    SELECT org_id, item_number, item_id, target AS subinventory
    FROM org_items LEFT JOIN caseless ON lookup_type = 'SUBINV' AND code = lower(catalog_group)
), fitting AS (
    SELECT source_header_id, max(k.code) AS type_code, max(k.txn_class) AS txn_class
    FROM staged s JOIN lookups k ON k.lookup_type = 'TXN_TYPE' AND k.reason_code = s.reason_code
     AND k.txn_code = s.transaction_code AND (k.status_code IS NULL OR k.status_code = s.status_code)
    GROUP BY ALL HAVING count(*) = 1
)
SELECT s.*, w.org_id, dw.org_id AS dest_org_id, i.item_id, i.subinventory, di.subinventory AS dest_subinventory,
       f.type_code, f.txn_class, regexp_extract_all(r.description, '[^.]+')[:8] AS account_segments
FROM staged s
LEFT JOIN fitting f USING (source_header_id)
LEFT JOIN warehouses w ON w.code = lower(s.source_warehouse)
LEFT JOIN warehouses dw ON dw.code = lower(s.dest_warehouse)
LEFT JOIN items i ON i.org_id = w.org_id AND i.item_number = s.item_segment1
LEFT JOIN items di ON di.org_id = dw.org_id AND di.item_number = s.item_segment1
LEFT JOIN lookups r ON r.lookup_type = 'REASON' AND r.code = s.reason_code
