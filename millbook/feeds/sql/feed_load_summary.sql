-- Records selected, loaded and rejected per file.
-- uses: feed_records
WITH files AS (
    SELECT DISTINCT file_name, regexp_extract(
        file_name, '^(discrete_cost|process_cost|create_operation|update_operation|onhand).*\.csv$', 1) AS feed
    FROM feed_lines
)
SELECT f.file_name, f.feed, count(line_no) AS selected, count(line_no) - count(problem) AS loaded,
       count(problem) AS rejected
FROM files f LEFT JOIN feed_records USING (file_name)
WHERE f.feed <> ''
GROUP BY ALL
