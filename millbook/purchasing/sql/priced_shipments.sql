-- Shipments with their supplier's name, order rate and price in base currency.
SELECT s.*, k.description AS vendor_name, coalesce(dist_rate, header_rate, 1) AS po_rate,
       round(price::DECIMAL(38, 6) * po_rate, 5)::DECIMAL(18, 6) AS po_price
FROM po_shipments s LEFT JOIN lookups k ON k.lookup_type = 'SUPPLIER' AND k.code = s.vendor_num
