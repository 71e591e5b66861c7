-- Unit costs by each org's costing method, on three bases.
WITH frozen AS (
    SELECT c.* FROM item_costs c JOIN orgs USING (org_id)
    WHERE process_enabled = 'N' AND cost_kind = 'DISCRETE' AND cost_type = 'Frozen'
), live AS (
    SELECT c.* FROM item_costs c JOIN orgs USING (org_id)
    WHERE process_enabled = 'Y' AND delete_mark = 0 AND period_code IS NOT NULL
), parts AS (
    SELECT DISTINCT item_id, org_id, 'ALL' AS period_code, 'both' AS basis, cost_element, resource_code, rate, item_cost
    FROM frozen
    UNION SELECT item_id, org_id, 'ALL', 'lower', cost_element, resource_code, rate, item_cost
    FROM frozen WHERE cost_level = 2
    UNION SELECT item_id, org_id, period_code, 'accounting', NULL, NULL, NULL, item_cost
    FROM live WHERE cost_kind = 'ACCOUNTING'
    UNION SELECT item_id, org_id, period_code, 'component', cost_class, NULL, NULL, item_cost
    FROM live WHERE cost_kind = 'PROCESS'
    UNION SELECT item_id, org_id, period_code, 'lower', cost_class, NULL, NULL, item_cost
    FROM live WHERE cost_kind = 'PROCESS' AND cost_level = 1
)
SELECT item_id, org_id, period_code,
       (sum(item_cost) FILTER (basis IN ('both', 'accounting')))::DECIMAL(18, 6) AS accounting_cost,
       (sum(item_cost) FILTER (basis IN ('both', 'component')))::DECIMAL(18, 6) AS component_cost,
       (sum(item_cost) FILTER (basis = 'lower'))::DECIMAL(18, 6) AS lower_cost
FROM parts
GROUP BY ALL
