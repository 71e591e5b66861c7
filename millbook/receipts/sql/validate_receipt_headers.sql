-- Dates, supplier and broken rules of pending headers.
-- uses: legacy_days
WITH headers AS (
    SELECT event_id, unnest(receipt_header) FROM receipt_events
    WHERE status IN ('U', 'E') AND receipt_header IS NOT NULL
)
SELECT event_id, e.day AS expected_date, e.day - 1 AS shipped_date, v.description AS vendor_name, v.tag AS site_code,
       list_filter([CASE WHEN record_id IS NULL THEN 'RECORD_ID' END,
                    CASE WHEN e.day IS NULL THEN 'EXPECTED_DATE' END,
                    CASE WHEN c.day IS NULL THEN 'CREATION_DATE' END,
                    CASE WHEN v.code IS NULL THEN 'VENDOR' WHEN v.tag IS NULL THEN 'SITE' END,
                    CASE WHEN m.code IS NULL THEN 'CURRENCY' END], lambda rule: rule IS NOT NULL) AS errors
FROM headers h
LEFT JOIN legacy_days e ON e.spelling = upper(h.expected_date)
LEFT JOIN legacy_days c ON c.spelling = upper(h.creation_date)
LEFT JOIN lookups v ON v.lookup_type = 'SUPPLIER' AND v.code = h.vendor_num
LEFT JOIN lookups m ON m.lookup_type = 'CURRENCY' AND m.code = h.currency
