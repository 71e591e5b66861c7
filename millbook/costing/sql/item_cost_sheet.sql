-- Process costs by class, and the change since the nearest earlier costed period.
-- uses: periods
WITH details AS (
    SELECT DISTINCT item_id, org_id, period_code, coalesce(start_date, 'infinity') AS start_date, cost_class, item_cost
    FROM item_costs JOIN periods USING (period_code)
    WHERE cost_kind = 'PROCESS' AND delete_mark = 0
), sheet AS (
    SELECT item_id, org_id, period_code, start_date,
           sum(item_cost) FILTER (cost_class = 'RMW') AS rmw,
           sum(item_cost) FILTER (cost_class = 'MAT_OH') AS mat_oh,
           sum(item_cost) FILTER (cost_class = 'RES_COST') AS res_cost,
           sum(item_cost) FILTER (cost_class = 'RES_OH') AS res_oh,
           sum(item_cost) FILTER (cost_class = 'YIELD_RES') AS yield_res,
           sum(item_cost) FILTER (cost_class = 'FG_MTL') AS fg_mtl,
           coalesce(sum(item_cost), 0) AS total_cost
    FROM details GROUP BY ALL
)
SELECT s.* EXCLUDE (start_date), s.total_cost - (
    SELECT e.total_cost FROM sheet e
    WHERE e.item_id = s.item_id AND e.org_id = s.org_id
      AND (e.start_date < s.start_date OR e.start_date = s.start_date AND e.period_code < s.period_code)
    ORDER BY e.start_date DESC, e.period_code DESC LIMIT 1) AS cost_change
FROM sheet s
