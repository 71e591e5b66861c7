-- Pending lines with the item, category and destination that their order gives, if it gives just one.
-- uses: event_lines
WITH triples AS (
    SELECT DISTINCT po_num, line_num, shipment_num, destination_type, i.item_number, category
    FROM po_shipments s LEFT JOIN org_items i
      ON i.item_id = s.item_id AND i.org_id = (SELECT org_id FROM orgs WHERE org_id = master_org_id)
), single AS (
    SELECT * FROM triples QUALIFY count(*) OVER (PARTITION BY po_num, line_num, shipment_num) = 1
)
SELECT event_id, line_pos, t.destination_type IS NOT NULL AND txn_type IS NOT NULL AS filled,
       CASE WHEN filled THEN t.item_number ELSE l.item_number END AS item_number,
       CASE WHEN filled THEN t.category ELSE l.category END AS category,
       CASE WHEN filled AND txn_type <> 'CORRECT' THEN t.destination_type END AS destination_type
FROM event_lines l LEFT JOIN single t USING (po_num, line_num, shipment_num)
WHERE pending
