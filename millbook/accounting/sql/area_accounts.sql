-- The material account of each org's stock areas.
SELECT org_id, org_code, area.name AS subinventory, area.material_account_id AS account_id
FROM (SELECT org_id, org_code, unnest(subinventories) AS area FROM orgs)
