-- The one stock account of each process-costed transaction.
-- uses: area_accounts
SELECT txn_id, count(DISTINCT a.account_id) FILTER (line_type = 'INV') AS accounts,
       CASE WHEN accounts = 1 THEN min(a.account_id) FILTER (line_type = 'INV') ELSE 0 END AS account_id
FROM acct_lines LEFT JOIN area_accounts a USING (org_id, subinventory)
WHERE costing = 'PROCESS'
GROUP BY txn_id
