-- The stock on hand per org, item and subinventory that valuation covers.
SELECT t.item_id, t.org_id, org_code, org_name, process_enabled, item_number, i.description, i.uom,
       k.description AS item_type, subinventory, sum(onhand_qty) AS quantity
FROM material_txns t
JOIN orgs o ON o.org_id = t.org_id
JOIN org_items i ON i.item_id = t.item_id AND i.org_id = t.org_id
JOIN lookups k ON k.lookup_type = 'SUBINV' AND k.code = i.catalog_group
WHERE onhand_qty IS NOT NULL AND subinventory <> 'YIELD COMP' AND org_code NOT IN ('LEG', 'ZZZ')
GROUP BY ALL
