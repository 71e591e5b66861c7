-- The stock at the costs of JUN-24 as given, and after the import of material costs and the copy of finished goods.
-- uses: import_process_costs, copy_discrete_to_process, stock_positions, unit_costs
WITH copied AS (
    -- An item without any process cost receives the copy, but no longer once the import has given it one.
    SELECT item_id, org_id, 'FG_MTL' AS cost_class, 0 AS cost_level, new_cost FROM copy_discrete_to_process
    WHERE (item_id, org_id) NOT IN (SELECT (item_id, org_id) FROM posted_material_costs)
       OR (item_id, org_id) IN (SELECT (item_id, org_id) FROM item_costs
                                WHERE cost_kind = 'PROCESS' AND cost_class = 'FG_MTL')
), in_force AS (
    SELECT item_id, org_id, cost_class, item_cost
    FROM import_process_costs ANTI JOIN copied USING (item_id, org_id, cost_class, cost_level)
    WHERE period_code = 'JUN-24'
    UNION
    SELECT item_id, org_id, cost_class, new_cost FROM copied
), costed AS (
    SELECT s.*, coalesce(component_cost, 0) AS old_cost,
           (CASE WHEN process_enabled = 'Y' THEN coalesce(total, 0) ELSE old_cost END)::DECIMAL(18, 6) AS new_cost
    FROM stock_positions s
    LEFT JOIN (SELECT item_id, org_id, sum(item_cost) AS total FROM in_force GROUP BY ALL) USING (item_id, org_id)
    LEFT JOIN unit_costs c ON c.item_id = s.item_id AND c.org_id = s.org_id
     AND period_code = CASE WHEN process_enabled = 'Y' THEN 'JUN-24' ELSE 'ALL' END
)
SELECT org_code, item_number, subinventory, 'JUN-24' AS period_code, org_name, description, uom, quantity,
       old_cost, new_cost, quantity * new_cost AS new_value, quantity * (new_cost - old_cost) AS value_change
FROM costed
