-- The last posted process cost record of each item and org.
-- uses: judged_cost_records
SELECT item_id, org_id, material_cost, file_name, line_no, count(*) OVER (PARTITION BY item_id, org_id) AS versions
FROM judged_cost_records
WHERE feed = 'process_cost' AND codes = '' AND material_cost IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id, org_id ORDER BY file_name DESC, line_no DESC) = 1
