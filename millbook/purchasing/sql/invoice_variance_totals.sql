-- Invoice variances per item, per category and in all.
-- uses: invoice_price_variance
SELECT ['ITEM', 'CATEGORY', NULL, 'TOTAL'][grouping(category, item_id) + 1] AS row_level, category, item_id,
       count(*) AS invoices, coalesce(sum(price_variance), 0) AS price_variance,
       coalesce(sum(rate_variance), 0) AS rate_variance
FROM invoice_price_variance JOIN po_shipments USING (shipment_id)
GROUP BY ROLLUP (category, item_id)
