-- The cost elements of valid discrete cost records.
-- uses: judged_cost_records
WITH shaped AS (
    SELECT *, concat(CASE WHEN material_cost IS NOT NULL THEN 'm' END, CASE WHEN overhead_pct IS NOT NULL THEN 'p' END,
                     CASE WHEN resource_cost IS NOT NULL THEN 'r' END, CASE WHEN overhead IS NOT NULL THEN 'o' END
              ) AS shape
    FROM judged_cost_records WHERE feed = 'discrete_cost' AND codes = ''
), elements AS (
    SELECT *, unnest(CASE WHEN shape = 'mp' THEN ['Item', 'MAT_OH']
                          WHEN shape = 'ro' THEN ['CON_RES', 'RES_OH']
                          WHEN shape = '' AND yield_cost IS NOT NULL THEN ['YIELD_RES']
                          ELSE ['NO_SHAPE'] END) AS resource_code
    FROM shaped
)
SELECT file_name, line_no, resource_code, item_id, org_id,
       round(CASE resource_code WHEN 'Item' THEN material_cost
                                WHEN 'MAT_OH' THEN material_cost::DECIMAL(38, 6) * overhead_pct * 0.01
                                WHEN 'CON_RES' THEN resource_cost
                                WHEN 'RES_OH' THEN resource_cost::DECIMAL(38, 6) * overhead
                                WHEN 'YIELD_RES' THEN yield_cost END, 6)::DECIMAL(38, 6) AS cost
FROM elements
