-- Ledger entries on work-in-process accounts for the batches signed off in May 2024.
-- uses: typed_txns, marked_lines
SELECT account_text AS account, upper(strftime(accounting_date, '%b-%y')) AS accounting_month,
       round(sum(coalesce(debit, 0)), 2)::DECIMAL(38, 2) AS debit,
       round(sum(coalesce(credit, 0)), 2)::DECIMAL(38, 2) AS credit,
       sum(coalesce(l.debit, 0)) - sum(coalesce(l.credit, 0)) AS net
FROM marked_lines l JOIN typed_txns USING (txn_id)
WHERE txn_class IN ('WIP ISSUE', 'WIP COMP')
  AND batch_id IN (SELECT batch_id FROM typed_txns
                   WHERE txn_class = 'BATCH COMP' AND strftime(txn_ts, '%Y-%m') = '2024-05')
  AND journal_status = 'F' AND l.account.segment4 IN ('13921', '13922', '13927')
  AND (costing = 'DISCRETE' OR concat_ws('/', costing, line_type, accounting_class, transferred) = 'PROCESS/IVA/IVA/Y')
GROUP BY 1, 2
