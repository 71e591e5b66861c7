-- Each movement at the accounting cost of its own period.
-- uses: typed_txns, period_costs
SELECT t.txn_id, t.period_code, p.period_code AS posted_period, c.accounting_cost AS unit_cost,
       t.quantity::DECIMAL(38, 3) * c.accounting_cost AS txn_value
FROM typed_txns t
LEFT JOIN period_costs c ON c.item_id = t.item_id AND c.org_id = t.org_id AND c.period_code = t.period_code
LEFT JOIN periods p ON t.updated_ts::DATE BETWEEN p.start_date AND p.end_date
