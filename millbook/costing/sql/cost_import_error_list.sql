-- The invalid cost records, numbered per feed.
-- uses: judged_cost_records
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY file_name, line_no) AS error_no, file_name, line_no,
       concat(org_code, '-', item_number, '=', codes) AS entry
FROM judged_cost_records WHERE codes <> ''
