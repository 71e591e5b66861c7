-- The typed records of both cost feeds.
-- uses: feed_records
SELECT file_name, line_no, feed, try_cast(cells[1] AS BIGINT) AS legacy_number, cells[2] AS item_status,
       cells[3] AS item_number, cells[4] AS org_code, cells[5] AS category,
       try_cast(cells[6] AS DECIMAL(18, 6)) AS material_cost, try_cast(cells[7] AS DECIMAL(18, 6)) AS overhead_pct,
       try_cast(cells[8] AS DECIMAL(18, 6)) AS resource_cost, try_cast(cells[9] AS DECIMAL(18, 6)) AS overhead,
       CASE WHEN feed = 'discrete_cost' THEN try_cast(cells[10] AS DECIMAL(18, 6)) END AS yield_cost,
       'NEW' AS record_status
FROM feed_records
WHERE feed IN ('discrete_cost', 'process_cost') AND problem IS NULL
