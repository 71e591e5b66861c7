-- The value of each stock line by cost element.
-- uses: typed_txns, marked_lines
SELECT line_id, txn_id, txn_ts, legal_entity, org_code, item_number, type_name, batch_id, lot, t.subinventory,
       CASE element_id WHEN 1 THEN 'Material' WHEN 2 THEN 'Overhead' WHEN 3 THEN 'Resource'
                       WHEN 5 THEN CASE costing WHEN 'DISCRETE' THEN 'Overhead' END END AS cost_element,
       quantity,
       CASE lower(type_name) WHEN 'miscellaneous issue' THEN least(base_value, -base_value)
                             WHEN 'miscellaneous receipt' THEN greatest(base_value, -base_value)
                             ELSE base_value END AS total_value
FROM marked_lines l
JOIN typed_txns t USING (txn_id)
JOIN orgs o ON o.org_id = t.org_id
JOIN org_items i ON i.item_id = t.item_id AND i.org_id = t.org_id
SEMI JOIN item_costs c ON c.item_id = t.item_id AND c.org_id = t.org_id AND c.cost_kind = l.costing
WHERE is_stock AND known_type AND process_enabled = CASE costing WHEN 'PROCESS' THEN 'Y' ELSE 'N' END
