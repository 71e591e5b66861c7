-- Stock lines by org, period and journal state.
-- uses: typed_txns, marked_lines
SELECT l.org_id, coalesce(t.period_code, 'NONE') AS period_code,
       CASE WHEN journal_status IS NULL THEN 'NO_JOURNAL'
            WHEN journal_status <> 'F' THEN 'DRAFT'
            WHEN transferred IS DISTINCT FROM 'Y' THEN 'NOT_TRANSFERRED'
            WHEN (accounting_date BETWEEN start_date AND end_date) IS NOT TRUE THEN 'OTHER_PERIOD'
            ELSE 'POSTED' END AS state,
       count(*) AS line_count, sum(coalesce(base_value, 0)) AS subledger_value,
       sum(coalesce(debit, 0)) - sum(coalesce(credit, 0)) AS journal_value,
       count(*) FILTER (coalesce(base_value, 0) + coalesce(credit, 0) <> coalesce(debit, 0)) AS differing_lines
FROM marked_lines l JOIN typed_txns t USING (txn_id) LEFT JOIN periods p ON p.period_code = t.period_code
WHERE is_stock
GROUP BY 1, 2, 3
