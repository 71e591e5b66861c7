-- Stock value at the costs of JUN-24, on four levels.
-- uses: stock_positions, unit_costs
WITH valued AS (
    SELECT s.*, coalesce(component_cost, 0) AS cost
    FROM stock_positions s LEFT JOIN unit_costs c ON c.item_id = s.item_id AND c.org_id = s.org_id
     AND period_code = CASE WHEN process_enabled = 'Y' THEN 'JUN-24' ELSE 'ALL' END
)
SELECT CASE grouping(org_code, item_number, subinventory) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 4
       END AS row_level,
       org_code, item_number, subinventory, coalesce(sum(quantity), 0) AS quantity,
       CASE WHEN grouping(subinventory) = 0 THEN max(cost) END AS unit_cost,
       coalesce(sum(quantity * cost), 0) AS total_value
FROM valued
GROUP BY ROLLUP (org_code, item_number, subinventory)
