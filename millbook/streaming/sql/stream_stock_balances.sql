-- The stock balances over all movements.
SELECT org_id, item_id, coalesce(subinventory, 'NONE') AS subinventory, sum(quantity) AS balance, count(*) AS txns,
       max(txn_ts) AS last_txn_ts
FROM material_txns WHERE subinventory IS DISTINCT FROM 'YIELD COMP'
GROUP BY 1, 2, 3
