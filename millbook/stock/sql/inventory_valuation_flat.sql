-- Stock value at the costs of MAY-24, with display labels.
-- uses: stock_positions, unit_costs
WITH valued AS (
    SELECT s.*, coalesce(component_cost, 0) AS unit_cost
    FROM stock_positions s LEFT JOIN unit_costs c ON c.item_id = s.item_id AND c.org_id = s.org_id
     AND period_code = CASE WHEN process_enabled = 'Y' THEN 'MAY-24' ELSE 'ALL' END
)
SELECT org_code, item_number, subinventory, org_code || ' ' || org_name AS org_label,
       concat(item_number, ' ', description, ' ', uom, ' ', CASE WHEN unit_cost < 0 THEN '-' END,
              format('{:,}', nullif(floor(abs(unit_cost))::BIGINT, 0)), right(unit_cost::VARCHAR, 7)) AS item_label,
       item_type, quantity, unit_cost, round(quantity * unit_cost, 2)::DECIMAL(38, 2) AS total_value
FROM valued
