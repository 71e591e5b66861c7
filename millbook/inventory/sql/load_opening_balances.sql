-- The typed records of the on-hand feed.
-- uses: feed_records
SELECT file_name, line_no, try_cast(cells[5] AS BIGINT) AS source_header_id, cells[13] AS item_number,
       try_cast(cells[15] AS BIGINT) AS org_id, cells[14] AS subinventory, cells[1] AS uom, day AS txn_date,
       try_cast(cells[16] AS DECIMAL(18, 3)) AS quantity, try_cast(cells[17] AS DECIMAL(18, 3)) AS primary_qty,
       try_cast(cells[18] AS BIGINT) AS type_id,
       array_to_string(list_transform(range(19, 27), lambda i: coalesce(cells[i], '')), '.') AS account,
       cells[28] AS lot
FROM feed_records LEFT JOIN legacy_days ON spelling = upper(cells[2])
WHERE feed = 'onhand' AND problem IS NULL
