-- The resource table after creating and updating.
-- uses: updated_resources
SELECT oprn_no, activity, resource_code, org_id, cost_class, uom, process_qty, new_usage AS resource_usage,
       is_primary, oprn_status, created, matches > 0 AS updated
FROM updated_resources
