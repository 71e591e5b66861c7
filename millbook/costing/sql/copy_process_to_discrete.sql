-- The process costs of bulk items for each discrete org that carries them.
WITH costs AS (
    SELECT item_id, CASE cost_class WHEN 'RMW' THEN 'Item' WHEN 'RES_COST' THEN 'CON_RES' ELSE cost_class END AS code,
           coalesce(max(item_cost) FILTER (cost_level = 0), 0)::DECIMAL(38, 6)
           + coalesce(min(item_cost) FILTER (cost_level = 1), 0) AS cost
    FROM item_costs
    WHERE cost_kind = 'PROCESS' AND period_code = 'JUN-24'
      AND cost_class IN ('RMW', 'RES_COST', 'MAT_OH', 'RES_OH', 'YIELD_RES')
      AND item_id IN (SELECT item_id FROM org_items WHERE regexp_matches(process_category, '.Bulk.'))
    GROUP BY ALL
)
SELECT item_id, org_id, code AS resource_code, cost,
       CASE WHEN costing_enabled = 'Y' AND in_rollup = 'Y' AND asset = 'Y' THEN 'VALID' ELSE 'ERROR' END AS status
FROM costs JOIN org_items USING (item_id) JOIN orgs USING (org_id)
WHERE process_enabled = 'N' AND org_code NOT IN ('LEG', 'ZZZ')
