-- The given resources with their old and new usage.
-- uses: updated_resources
SELECT oprn_no, activity, resource_code, resource_usage AS old_usage, new_usage, matches, file_name, line_no
FROM updated_resources WHERE NOT created
