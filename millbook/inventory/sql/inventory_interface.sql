-- The outbox: accepted movements, and the in-transit mirrors of transfers.
-- uses: validate_inventory_txns
WITH accepted AS (
    SELECT d.*, CASE concat(reason_code, '/', transaction_code) WHEN 'TI/A' THEN 'D' WHEN 'TO/D' THEN 'A' END AS mirror
    FROM derived_staging d JOIN validate_inventory_txns USING (source_header_id) WHERE status = 'PROCESSED'
), legs AS (
    SELECT source_header_id, 'MAIN' AS leg, CASE WHEN mirror = 'D' THEN dest_org_id ELSE org_id END AS org_id,
           CASE WHEN reason_code IN ('WC', 'BC') THEN 'YIELD COMP' ELSE subinventory END AS subinventory,
           type_code, transaction_code
    FROM accepted
    UNION ALL
    SELECT source_header_id, 'MIRROR', org_id, 'INTRANSIT',
           (SELECT CASE WHEN count(*) = 1 THEN max(code) END FROM lookups k
            WHERE lookup_type = 'TXN_TYPE' AND k.reason_code = a.reason_code AND k.txn_code = a.mirror
              AND k.status_code IS NULL),
           mirror
    FROM accepted a WHERE mirror IS NOT NULL
)
SELECT source_header_id, leg, item_segment1 AS item_number, l.org_id, l.subinventory, l.type_code, reason_code,
       l.transaction_code, transaction_date,
       CASE WHEN l.transaction_code = 'D' THEN -transaction_quantity ELSE transaction_quantity END AS quantity
FROM legs l JOIN accepted USING (source_header_id)
