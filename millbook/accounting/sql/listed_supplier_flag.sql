-- Whether each movement's supplier was on the special-accounting list.
-- uses: typed_txns
WITH sellers AS (
    SELECT po_id, max(vendor_num) AS vendor_num FROM po_shipments GROUP BY po_id
    HAVING count(DISTINCT vendor_num) = 1
       AND max(vendor_num) IN (SELECT code FROM lookups WHERE lookup_type = 'SUPPLIER')
)
SELECT txn_id, vendor_num,
       CASE WHEN vendor_num IS NULL THEN NULL
            WHEN k.code IS NOT NULL AND coalesce(k.end_date, DATE '2024-07-01') >= txn_ts::DATE THEN 'Y'
            ELSE 'N' END AS listed
FROM typed_txns t
LEFT JOIN sellers s ON s.po_id = CASE WHEN known_type THEN t.po_id END
LEFT JOIN lookups k ON k.lookup_type = 'LISTED_SUPPLIER' AND k.code = vendor_num
