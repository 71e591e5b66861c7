-- The highest pending total of finished goods for each process org that receives them.
WITH totals AS (
    SELECT item_id, org_id, sum(item_cost) AS total
    FROM (SELECT DISTINCT * FROM item_costs WHERE cost_kind = 'DISCRETE' AND cost_type = 'Pending')
    WHERE item_id IN (SELECT item_id FROM org_items WHERE regexp_matches(process_category, 'Discrete.'))
    GROUP BY ALL
), best AS (
    SELECT item_id, max(total)::DECIMAL(18, 6) AS new_cost FROM totals GROUP BY ALL
), process AS (
    SELECT *, period_code = 'JUN-24' AND cost_class = 'FG_MTL' AND cost_level = 0 AND delete_mark = 0 AS replaced
    FROM item_costs WHERE cost_kind = 'PROCESS'
)
SELECT item_id, org_id, max(item_cost) FILTER (replaced) AS old_cost, new_cost,
       CASE WHEN bool_or(replaced) THEN 'UPDATED' ELSE 'INSERTED' END AS action
FROM org_items JOIN orgs USING (org_id) JOIN best USING (item_id) LEFT JOIN process USING (item_id, org_id)
WHERE process_costed = 'Y' AND process_enabled = 'Y' AND new_cost > 0
GROUP BY item_id, org_id, new_cost
HAVING count(cost_kind) = 0 OR bool_or(cost_class = 'FG_MTL')
