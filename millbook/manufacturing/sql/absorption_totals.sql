-- Org subtotals and the grand total of what was earned.
-- uses: absorption
SELECT CASE WHEN org_code IS NULL THEN 'TOTAL' ELSE 'ORG' END AS row_level, org_code, count(*) AS txns,
       coalesce(sum(labor), 0) AS labor, coalesce(sum(overhead), 0) AS overhead,
       coalesce(sum(total_loh), 0) AS total_loh, coalesce(sum(yield_loss), 0) AS yield_loss,
       coalesce(sum(total_earned), 0) AS total_earned
FROM absorption
GROUP BY ROLLUP (org_code)
