-- The verdict on each record that creates an operation resource.
-- uses: operation_records
WITH derived AS (
    SELECT r.*, org_id,
           (SELECT CASE WHEN count(DISTINCT uom) = 1 THEN max(uom) END FROM org_items i
            WHERE i.item_number = r.item_number) AS uom,
           (SELECT CASE WHEN count(DISTINCT cost_class) = 1 THEN max(cost_class) END FROM operation_resources o
            WHERE o.resource_code = r.resource_code) AS cost_class,
           EXISTS (SELECT 1 FROM operation_resources o
                   WHERE o.oprn_no = r.oprn_no AND o.activity = r.activity
                     AND o.resource_code = r.resource_code) AS known
    FROM operation_records r LEFT JOIN orgs USING (org_code) WHERE feed = 'create_operation'
), checked AS (
    SELECT *, list_filter([CASE WHEN oprn_no IS NULL OR activity IS NULL THEN 'NAME' END,
                           CASE WHEN org_id IS NULL THEN 'ORG' END,
                           CASE WHEN uom IS NULL THEN 'UOM' END,
                           CASE WHEN cost_class IS NULL THEN 'CLASS' END], lambda code: code IS NOT NULL) AS faults
    FROM derived
), judged AS (
    SELECT *, CASE WHEN len(faults) = 0 AND (known OR row_number() OVER (
                       PARTITION BY oprn_no, activity, resource_code, len(faults) ORDER BY file_name, line_no) > 1)
                   THEN ['DUPLICATE'] ELSE faults END AS errors
    FROM checked
)
SELECT file_name, line_no, oprn_no, resource_code, org_id, uom, cost_class,
       CASE WHEN len(errors) = 0 THEN (
           oprn_no NOT IN (SELECT oprn_no FROM operation_resources)
           AND row_number() OVER (PARTITION BY oprn_no, len(errors) ORDER BY file_name, line_no) = 1)::INTEGER
       END AS is_primary,
       errors
FROM judged
