-- From the valuation report to the stock value in the books, movement by movement.
-- uses: inventory_valuation, unit_costs
WITH stock_lines AS (
    SELECT txn_id, sum(base_value) AS booked FROM acct_lines
    WHERE costing = 'PROCESS' AND valuation_type = 'STD' AND line_type = 'INV'
       OR costing = 'DISCRETE' AND line_type <> '2'
    GROUP BY ALL
), movements AS (
    SELECT t.org_id, t.item_id, coalesce(c.component_cost, 0)::DECIMAL(18, 6) AS unit_cost, l.txn_id IS NULL AS no_line,
           coalesce(booked, 0) AS booked,
           quantity::DECIMAL(20, 3) * unit_cost AS moved, coalesce(onhand_qty, 0)::DECIMAL(20, 3) * unit_cost AS held
    FROM material_txns t
    LEFT JOIN stock_lines l ON l.txn_id = t.txn_id
    LEFT JOIN unit_costs c ON c.item_id = t.item_id AND c.org_id = t.org_id AND c.period_code IN ('JUN-24', 'ALL')
    WHERE subinventory IS DISTINCT FROM 'YIELD COMP'
), reported AS (
    SELECT o.org_id, i.item_id, v.total_value
    FROM inventory_valuation v
    JOIN orgs o ON o.org_code = v.org_code
    JOIN org_items i ON i.org_id = o.org_id AND i.item_number = v.item_number
    WHERE row_level = 2
)
SELECT org_id, item_id, unit_cost,
       coalesce(max(total_value), 0)::DECIMAL(38, 9) AS report_value,
       (sum(held) - coalesce(max(total_value), 0))::DECIMAL(38, 9) AS left_out,
       sum(moved - held)::DECIMAL(38, 9) AS quantity_gap,
       sum(CASE WHEN no_line THEN -moved ELSE 0 END)::DECIMAL(38, 9) AS unbooked,
       sum(CASE WHEN no_line THEN 0 ELSE booked::DECIMAL(38, 9) - moved END)::DECIMAL(38, 9) AS cost_gap,
       sum(booked)::DECIMAL(38, 9) AS book_value
FROM movements LEFT JOIN reported USING (org_id, item_id)
GROUP BY org_id, item_id, unit_cost
