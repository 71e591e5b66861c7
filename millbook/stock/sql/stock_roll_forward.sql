-- Stock by period from each item's first movement through June 2024.
-- uses: typed_txns, period_costs
WITH moves AS (
    SELECT item_id, org_id, period_code, start_date,
           sum(quantity) FILTER (quantity > 0) AS qty_in, sum(quantity) FILTER (quantity < 0) AS qty_out
    FROM typed_txns JOIN periods USING (period_code)
    WHERE subinventory IS DISTINCT FROM 'YIELD COMP' AND start_date <= DATE '2024-06-30'
    GROUP BY ALL
), grid AS (
    SELECT item_id, org_id, period_code, start_date
    FROM (SELECT item_id, org_id, min(start_date) AS first_start FROM moves GROUP BY ALL)
    JOIN periods ON start_date BETWEEN first_start AND DATE '2024-06-30'
), rolled AS (
    SELECT item_id, org_id, period_code, coalesce(qty_in, 0) AS added, coalesce(qty_out, 0) AS removed,
           sum(added + removed) OVER (PARTITION BY item_id, org_id ORDER BY start_date) AS closing_qty
    FROM grid LEFT JOIN moves USING (item_id, org_id, period_code, start_date)
)
SELECT item_id, org_id, period_code, closing_qty - added - removed AS opening_qty, added AS qty_in,
       removed AS qty_out, closing_qty, closing_qty * coalesce(component_cost, 0) AS closing_value
FROM rolled LEFT JOIN period_costs USING (item_id, org_id, period_code)
