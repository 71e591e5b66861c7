-- Every shipment's balance at every period end, added up anew each time.
-- uses: live_invoices, priced_shipments
WITH scaled AS (
    SELECT shipment_id, invoice.accounting_date AS day,
           (invoice.quantity * 1000)::HUGEINT * (from_size::DECIMAL(38, 6) * 1000000)::HUGEINT AS top,
           (to_size::DECIMAL(38, 6) * 1000000)::HUGEINT AS bottom
    FROM live_invoices
), changes AS (
    SELECT shipment_id, day, -(sign(top) * ((2 * abs(top) + bottom) // (2 * bottom)))::DECIMAL(34, 0) * 0.001 AS change
    FROM scaled
    UNION ALL
    SELECT shipment_id, txn_ts::DATE, quantity FROM receipt_history
    WHERE txn_type IN ('DELIVER', 'CORRECT', 'RETURN') AND destination_type IN ('INVENTORY', 'EXPENSE', 'SHOP FLOOR')
), balances AS (
    SELECT code AS period_code, shipment_id, sum(change) AS excess
    FROM changes JOIN lookups ON lookup_type = 'PERIOD' AND end_date <= DATE '2024-06-30' AND day <= end_date
    GROUP BY ALL
)
SELECT period_code, ship_to_org_id AS org_id, vendor_num, vendor_name, count(*) AS open_shipments,
       count(*) FILTER (price IS NULL) AS unpriced, coalesce(sum(round(excess * po_price, 2)), 0) AS accrued_value
FROM balances JOIN priced_shipments USING (shipment_id)
WHERE excess > 0
GROUP BY ALL
