-- The typed records of both operation feeds.
-- uses: feed_records
SELECT file_name, line_no, feed, cells[1] AS oprn_no, cells[3] AS item_number, day AS start_date, cells[5] AS org_code,
       cells[6] AS activity, cells[7] AS resource_code, try_cast(cells[8] AS DECIMAL(18, 3)) AS process_qty,
       try_cast(cells[9] AS DECIMAL(18, 6)) AS usage_value
FROM feed_records LEFT JOIN legacy_days ON spelling = upper(cells[4])
WHERE feed = 'create_operation' AND problem IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, feed, cells[1] AS item_number, cells[2] AS resource_code,
       try_cast(cells[3] AS DECIMAL(18, 6)) AS usage_value
FROM feed_records WHERE feed = 'update_operation' AND problem IS NULL
