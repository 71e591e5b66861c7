-- The figures of June 2024 per org, each taken from its own report.
-- uses: inventory_valuation, yield_usage_variance, purchase_price_variance, validate_inventory_txns
WITH batches AS (
    SELECT org_id, sum(yield_var) AS yield_var, sum(usage_var) AS usage_var,
           count(DISTINCT batch_id) FILTER (status = 'ERROR') AS error_batches
    FROM yield_usage_variance JOIN batch_yield USING (batch_id, item_id)
    WHERE strftime(completed_ts, '%Y-%m') = '2024-06' GROUP BY ALL
), purchases AS (
    SELECT org_id, sum(price_variance) AS purchase_variance
    FROM purchase_price_variance JOIN receipt_history USING (rcv_txn_id)
    WHERE strftime(txn_ts, '%Y-%m') = '2024-06' GROUP BY ALL
), rejects AS (
    SELECT org_id, count(*) AS rejected_txns
    FROM validate_inventory_txns JOIN derived_staging USING (source_header_id)
    WHERE status = 'ERROR' AND strftime(transaction_date, '%Y-%m') = '2024-06' GROUP BY ALL
)
SELECT o.org_code, coalesce(total_value, 0) AS stock_value, coalesce(yield_var, 0) AS yield_var,
       coalesce(usage_var, 0) AS usage_var, coalesce(error_batches, 0) AS error_batches,
       coalesce(purchase_variance, 0) AS purchase_variance, coalesce(rejected_txns, 0) AS rejected_txns
FROM orgs o
LEFT JOIN batches USING (org_id) LEFT JOIN purchases USING (org_id) LEFT JOIN rejects USING (org_id)
LEFT JOIN inventory_valuation v ON v.org_code = o.org_code AND row_level = 1
