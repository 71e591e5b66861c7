-- The stream ends with every operation record that loads.
-- uses: operation_records
SELECT file_name, line_no, feed, oprn_no, item_number, resource_code, start_date, usage_value FROM operation_records
