-- What arrivals leave of the dispatches, oldest first.
WITH moves AS (
    SELECT *, sum(greatest(quantity, 0)) OVER (PARTITION BY item_id, org_id ORDER BY txn_ts, txn_id)
              + sum(least(quantity, 0)) OVER (PARTITION BY item_id, org_id) AS uncovered
    FROM material_txns WHERE subinventory = 'INTRANSIT'
)
SELECT txn_id, item_id, org_id, least(quantity, uncovered)::DECIMAL(18, 3) AS open_qty,
       (DATE '2024-06-30' - txn_ts::DATE)::INTEGER AS age_days
FROM moves WHERE quantity > 0 AND uncovered > 0
