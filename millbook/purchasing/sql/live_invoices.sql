-- Invoices that are neither cancelled nor discarded, with the sizes of their two units.
WITH sizes AS (
    SELECT code, try_cast(tag AS DECIMAL(18, 6)) AS size FROM lookups WHERE lookup_type = 'UOM'
)
SELECT shipment_id, invoice_pos::INTEGER AS invoice_pos, invoice,
       CASE WHEN match_option = 'R' THEN r.size ELSE 1 END AS from_size,
       CASE WHEN match_option = 'R' THEN nullif(o.size, 0) ELSE 1 END AS to_size
FROM (SELECT shipment_id, match_option, uom,
             unnest(invoices) AS invoice, generate_subscripts(invoices, 1) AS invoice_pos
      FROM po_shipments)
LEFT JOIN sizes r ON r.code = invoice.receipt_uom
LEFT JOIN sizes o ON o.code = uom
WHERE invoice.cancelled = 'N' AND invoice.discarded = 'N'
