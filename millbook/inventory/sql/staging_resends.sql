-- Movements that were staged more than once.
SELECT trim(source_code, ' ') AS source_code, source_line_id, count(*) AS copies,
       min(source_header_id) AS first_id, max(source_header_id) AS last_id,
       count(*) FILTER (lower(status_flag) = 'processed') AS processed,
       count(DISTINCT transaction_quantity) > 1 AS conflicting
FROM inv_staging
WHERE trim(source_code, ' ') <> '' AND source_line_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
