-- Suppliers ranked per period by their variances.
-- uses: purchase_price_variance, invoice_price_variance
WITH amounts AS (
    SELECT period_code, shipment_id, price_variance AS purchase
    FROM purchase_price_variance JOIN receipt_history USING (rcv_txn_id)
    JOIN periods ON txn_ts::DATE BETWEEN start_date AND end_date
    UNION ALL BY NAME
    SELECT period_code, shipment_id, price_variance AS invoiced, rate_variance AS exchange FROM invoice_price_variance
), totals AS (
    SELECT period_code, vendor_num, coalesce(sum(purchase), 0) AS purchase_variance,
           coalesce(sum(invoiced), 0) AS invoice_variance, coalesce(sum(exchange), 0) AS rate_variance,
           purchase_variance::DECIMAL(38, 6) + invoice_variance + rate_variance AS total_variance
    FROM amounts JOIN po_shipments USING (shipment_id) WHERE vendor_num IS NOT NULL GROUP BY 1, 2
)
SELECT *, (rank() OVER (PARTITION BY period_code ORDER BY total_variance DESC))::INTEGER AS variance_rank FROM totals
