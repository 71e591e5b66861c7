-- Items with a yield factor whose lower-level material cost of JUN-24 is ambiguous.
SELECT item_number, min(item_cost) AS lowest_cost, max(item_cost) AS highest_cost
FROM item_costs JOIN org_items USING (item_id, org_id)
WHERE cost_kind = 'PROCESS' AND delete_mark = 0 AND period_code = 'JUN-24' AND cost_class = 'RMW' AND cost_level = 1
  AND process_category IS NOT NULL
  AND item_id IN (SELECT item_id FROM org_items JOIN orgs USING (org_id)
                  WHERE org_id = master_org_id AND yield_factor IS NOT NULL)
GROUP BY item_number HAVING count(DISTINCT item_cost) > 1
