-- Invoices against order price and exchange rate.
-- uses: priced_shipments, live_invoices, periods
SELECT shipment_id, invoice_pos, invoice.invoice_num, invoice.invoice_date, period_code, vendor_name,
       CASE WHEN po_type IN ('BLANKET', 'PLANNED') THEN concat(po_num, ' - ', release_num) ELSE po_num END AS po_label,
       CASE WHEN invoice.quantity > 0 THEN 'ENTRY' WHEN invoice.quantity < 0 THEN 'REVERSAL' ELSE 'ADJUSTMENT'
       END AS entry_type,
       invoice.quantity::DOUBLE * from_size / to_size AS qty_invoiced, price AS po_price, po_rate,
       invoice.price AS invoice_price, coalesce(invoice.rate, 1) AS invoice_rate,
       CASE WHEN invoice.rate IS NOT NULL THEN invoice.base_price_var ELSE invoice.price_var END AS price_variance,
       invoice.rate_var AS rate_variance
FROM live_invoices JOIN priced_shipments USING (shipment_id)
JOIN periods ON invoice.accounting_date BETWEEN start_date AND end_date
WHERE destination_type IN ('INVENTORY', 'SHOP FLOOR') AND item_id IS NOT NULL AND ship_location IS NOT NULL
