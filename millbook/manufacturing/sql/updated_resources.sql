-- Given and newly created resources, each with the last update record that applies to it.
-- uses: create_operations
WITH resources AS (
    SELECT *, false AS created FROM operation_resources
    UNION ALL BY NAME
    SELECT c.oprn_no, org_id, activity, c.resource_code, cost_class, uom, process_qty, usage_value AS resource_usage,
           is_primary, true AS created,
           (SELECT CASE WHEN count(*) = 0 THEN 700 ELSE max(oprn_status) END FROM operation_resources o
            WHERE o.oprn_no = c.oprn_no) AS oprn_status
    FROM create_operations c JOIN operation_records USING (file_name, line_no) WHERE len(errors) = 0
)
SELECT r.*, u.file_name, u.line_no, CASE WHEN u.line_no IS NULL THEN resource_usage ELSE usage_value END AS new_usage,
       count(u.line_no) OVER same_row AS matches
FROM resources r LEFT JOIN operation_records u
  ON u.feed = 'update_operation' AND u.resource_code = r.resource_code AND contains(r.oprn_no, u.item_number)
WINDOW same_row AS (PARTITION BY r.oprn_no, r.activity, r.resource_code)
QUALIFY row_number() OVER (same_row ORDER BY u.file_name DESC, u.line_no DESC) = 1
