-- How far each item's process and discrete costs lie apart.
-- uses: unit_costs
WITH costs AS (
    SELECT item_id, component_cost AS cost, process_enabled = 'Y' AS process
    FROM unit_costs JOIN orgs USING (org_id)
    WHERE component_cost > 0 AND period_code = CASE process_enabled WHEN 'Y' THEN 'JUN-24' ELSE 'ALL' END
), gaps AS (
    SELECT item_id, max(abs(p.cost - d.cost))::DECIMAL(18, 6) AS gap
    FROM costs p JOIN costs d USING (item_id) WHERE p.process AND NOT d.process GROUP BY ALL
)
SELECT item_id,
       min(cost) FILTER (process) AS process_min, max(cost) FILTER (process) AS process_max,
       min(cost) FILTER (NOT process) AS discrete_min, max(cost) FILTER (NOT process) AS discrete_max, gap,
       CASE WHEN bool_and(process) THEN 'ONLY_PROCESS'
            WHEN bool_and(NOT process) THEN 'ONLY_DISCRETE'
            WHEN gap * 20 > min(cost) THEN 'DRIFTED'
            ELSE 'ALIGNED' END AS verdict
FROM costs LEFT JOIN gaps USING (item_id)
GROUP BY item_id, gap
