-- Cost records with their item and their error codes, joined by semicolons.
-- uses: load_cost_feeds
SELECT r.*, i.item_id, i.org_id,
       CASE WHEN i.item_id IS NULL THEN 'NO_ITEM_ORG'
            WHEN feed = 'discrete_cost' THEN concat_ws(';',
                CASE WHEN costing_enabled IS DISTINCT FROM 'Y' THEN 'NOT_COSTED' END,
                CASE WHEN in_rollup IS DISTINCT FROM 'Y' THEN 'NOT_IN_ROLLUP' END,
                CASE WHEN asset IS DISTINCT FROM 'Y' THEN 'NOT_ASSET' END)
            ELSE concat_ws(';',
                CASE WHEN process_costed IS DISTINCT FROM 'Y' THEN 'NOT_PROCESS_COSTED' END,
                CASE WHEN recipe_enabled IS DISTINCT FROM 'Y' THEN 'NOT_RECIPE' END) END AS codes
FROM load_cost_feeds r
LEFT JOIN orgs o ON o.org_code = r.org_code
LEFT JOIN org_items i ON i.org_id = o.org_id AND i.item_number = r.item_number
