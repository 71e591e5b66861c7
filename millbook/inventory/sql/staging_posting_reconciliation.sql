-- Processed staging rows against their postings.
WITH processed AS (
    SELECT source_header_id, outbox IS NOT NULL AS waiting,
           CASE WHEN trim(transaction_code, ' ') = 'D' THEN -transaction_quantity ELSE transaction_quantity END AS qty
    FROM inv_staging WHERE lower(status_flag) = 'processed'
), ids AS (
    SELECT source_header_id FROM processed
    UNION SELECT source_header_id FROM material_txns WHERE source_header_id IS NOT NULL
), counted AS (
    SELECT * FROM material_txns WHERE subinventory IS DISTINCT FROM 'INTRANSIT'
)
SELECT source_header_id, qty AS staged_qty, count(txn_id) AS postings, sum(quantity) AS posted_qty,
       CASE WHEN qty IS NULL THEN 'NOT_STAGED'
            WHEN postings = 0 AND waiting THEN 'IN_OUTBOX'
            WHEN postings = 0 THEN 'LOST'
            WHEN postings >= 2 THEN 'POSTED_TWICE'
            WHEN posted_qty <> qty THEN 'QTY_DIFFERS'
            ELSE 'OK' END AS verdict
FROM ids LEFT JOIN processed USING (source_header_id) LEFT JOIN counted USING (source_header_id)
GROUP BY source_header_id, qty, waiting
