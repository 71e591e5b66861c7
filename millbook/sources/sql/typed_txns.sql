-- Stock movements with their type and the period that covers them.
-- uses: periods
SELECT t.*, k.code IS NOT NULL AS known_type, k.description AS type_name, k.txn_class, p.period_code
FROM material_txns t
LEFT JOIN lookups k ON k.lookup_type = 'TXN_TYPE' AND k.code = t.type_code
LEFT JOIN periods p ON t.txn_ts::DATE BETWEEN p.start_date AND p.end_date
