-- Accounting lines with their account as text and whether they are stock lines.
SELECT *,
       CASE WHEN account IS NOT NULL THEN concat(
           account.segment1, '.', account.segment2, '.', account.segment3, '.', account.segment4, '.',
           account.segment5, '.', account.segment6, '.', account.segment7, '.', account.segment8) END AS account_text,
       CASE costing WHEN 'PROCESS' THEN valuation_type = 'STD' AND line_type = 'INV'
                    WHEN 'DISCRETE' THEN line_type <> '2' END IS TRUE AS is_stock
FROM acct_lines
