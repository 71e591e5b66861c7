-- Rejected new rows per source warehouse and rule.
-- uses: validate_inventory_txns
SELECT upper(source_warehouse) AS source_warehouse, rule, count(*) AS rejected,
       count(*) FILTER (errors = [rule]) AS only_error, min(transaction_date) AS oldest_ts
FROM (SELECT *, unnest(errors) AS rule FROM validate_inventory_txns) JOIN derived_staging USING (source_header_id)
GROUP BY 1, 2
