-- The yield-loss usage of operations at the material costs of JUN-24.
WITH costs AS (
    SELECT DISTINCT item_id, item_cost FROM item_costs JOIN org_items USING (item_id, org_id)
    WHERE cost_kind = 'PROCESS' AND delete_mark = 0 AND period_code = 'JUN-24' AND cost_class = 'RMW'
      AND cost_level = 1 AND process_category IS NOT NULL AND item_cost IS NOT NULL
), usages AS (
    SELECT item_number, round(coalesce(max(item_cost), 0)::DECIMAL(38, 6) * yield_factor, 5)::DECIMAL(18, 6) AS loss
    FROM org_items JOIN orgs USING (org_id) LEFT JOIN costs USING (item_id)
    WHERE org_id = master_org_id AND yield_factor IS NOT NULL
    GROUP BY item_number, yield_factor HAVING count(*) = 1
)
SELECT oprn_no, activity, max(item_number) AS item_number, resource_usage AS old_usage,
       coalesce(arg_max(loss, item_number), resource_usage) AS new_usage
FROM operation_resources LEFT JOIN usages ON contains(oprn_no, item_number)
WHERE resource_code = 'YIELD_RES'
GROUP BY oprn_no, activity, resource_usage
