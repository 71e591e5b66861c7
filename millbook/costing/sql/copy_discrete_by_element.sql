-- The frozen costs of finished goods by class for each process org.
WITH elements AS (
    SELECT item_id, cost_element, resource_code,
           coalesce(max(item_cost) FILTER (cost_level = 1), 0)
           + coalesce(min(item_cost) FILTER (cost_level = 2), 0) AS cost
    FROM item_costs WHERE cost_kind = 'DISCRETE' AND cost_type = 'Frozen' AND item_cost <> 0
    GROUP BY ALL
), mapping(element, resource, mapped) AS (
    VALUES ('Resource', 'CON_RES', 'RES_COST'), ('Resource', NULL, 'RES_COST'), ('Material', 'Item', 'RMW'),
           ('Material', NULL, 'RMW'), ('Material Overhead', NULL, 'MAT_OH'), ('Overhead', NULL, 'RES_OH')
), copies AS (
    SELECT item_id, org_id, coalesce(mapped, resource_code, 'NONE') AS cost_class, sum(cost)::DECIMAL(18, 6) AS new_cost
    FROM org_items JOIN orgs USING (org_id) JOIN elements USING (item_id)
    LEFT JOIN mapping ON element = cost_element AND resource IS NOT DISTINCT FROM resource_code
    WHERE process_enabled = 'Y' AND process_costed = 'Y' AND regexp_matches(process_category, 'Discrete.')
    GROUP BY ALL
)
SELECT *, CASE WHEN cost_class NOT IN (SELECT code FROM lookups WHERE lookup_type = 'COST_CLASS') THEN 'NOT_PROCESSED'
               WHEN EXISTS (SELECT 1 FROM item_costs c
                            WHERE c.item_id = n.item_id AND c.org_id = n.org_id AND c.cost_class = n.cost_class
                              AND cost_kind = 'PROCESS' AND period_code = 'JUN-24' AND cost_level = 0
                              AND delete_mark = 0) THEN 'UPDATED'
               ELSE 'INSERTED' END AS action
FROM copies n
