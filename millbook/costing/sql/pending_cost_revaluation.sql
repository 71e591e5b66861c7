-- The change in stock value if pending costs were frozen.
WITH details AS (
    SELECT DISTINCT item_id, org_id, cost_type, cost_element, resource_code, rate, item_cost
    FROM item_costs JOIN orgs USING (org_id) WHERE cost_kind = 'DISCRETE' AND process_enabled = 'N'
), costs AS (
    SELECT item_id, org_id, cost_type, coalesce(sum(item_cost), 0)::DECIMAL(18, 6) AS cost FROM details GROUP BY ALL
), stock AS (
    SELECT item_id, org_id, sum(onhand_qty) AS quantity FROM material_txns
    WHERE onhand_qty IS NOT NULL AND subinventory <> 'YIELD COMP' GROUP BY ALL
)
SELECT s.*, coalesce(f.cost, 0) AS frozen_cost, p.cost AS pending_cost,
       quantity * (p.cost - coalesce(f.cost, 0)) AS value_change
FROM stock s
JOIN costs p ON p.item_id = s.item_id AND p.org_id = s.org_id AND p.cost_type = 'Pending'
LEFT JOIN costs f ON f.item_id = s.item_id AND f.org_id = s.org_id AND f.cost_type = 'Frozen'
