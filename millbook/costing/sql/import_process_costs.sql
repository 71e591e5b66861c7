-- The live process costs after the import.
-- uses: posted_material_costs
WITH live AS (
    SELECT item_id, org_id, period_code, cost_class, cost_level, item_cost
    FROM item_costs WHERE cost_kind = 'PROCESS' AND delete_mark = 0
), posted AS (
    SELECT item_id, org_id, 'JUN-24' AS period_code, 'RMW' AS cost_class, 0 AS cost_level, material_cost
    FROM posted_material_costs
)
SELECT *, 'KEPT' AS action FROM live ANTI JOIN posted USING (item_id, org_id, period_code, cost_class, cost_level)
UNION ALL
SELECT *, 'UPDATED' FROM posted SEMI JOIN live USING (item_id, org_id, period_code, cost_class, cost_level)
UNION ALL
SELECT *, 'INSERTED' FROM posted ANTI JOIN live USING (item_id, org_id, period_code, cost_class, cost_level)
