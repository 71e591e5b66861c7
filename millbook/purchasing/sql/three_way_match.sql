-- Ordered, delivered and invoiced quantities. Units are converted in whole numbers, as division is inexact here.
-- uses: live_invoices
WITH scaled AS (
    SELECT shipment_id, (invoice.quantity * 1000)::HUGEINT * (from_size::DECIMAL(38, 6) * 1000000)::HUGEINT AS top,
           (to_size::DECIMAL(38, 6) * 1000000)::HUGEINT AS bottom
    FROM live_invoices
), invoiced AS (
    SELECT shipment_id, sum(sign(top) * ((2 * abs(top) + bottom) // (2 * bottom)))::DECIMAL(34, 0) * 0.001 AS qty
    FROM scaled GROUP BY ALL
), delivered AS (
    SELECT shipment_id, sum(quantity) AS qty FROM receipt_history
    WHERE txn_type IN ('DELIVER', 'CORRECT', 'RETURN') AND destination_type IN ('INVENTORY', 'EXPENSE', 'SHOP FLOOR')
    GROUP BY ALL
), quantities AS (
    SELECT shipment_id, coalesce(ordered_qty, 0) AS ordered_qty, coalesce(d.qty, 0) AS delivered_qty,
           coalesce(i.qty, 0) AS invoiced_qty
    FROM po_shipments LEFT JOIN delivered d USING (shipment_id) LEFT JOIN invoiced i USING (shipment_id)
)
SELECT *, CASE WHEN invoiced_qty > delivered_qty THEN 'OVER_INVOICED'
               WHEN delivered_qty > ordered_qty THEN 'OVER_DELIVERED'
               WHEN invoiced_qty < delivered_qty THEN 'AWAITING_INVOICE'
               WHEN delivered_qty < ordered_qty THEN 'OPEN'
               ELSE 'MATCHED' END AS verdict
FROM quantities
