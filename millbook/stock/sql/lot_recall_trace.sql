-- Held lots and all lots made from them.
-- uses: typed_txns
WITH RECURSIVE links AS (
    SELECT DISTINCT a.item_id, a.lot, b.item_id AS made_item, b.lot AS made_lot
    FROM typed_txns a JOIN typed_txns b USING (batch_id)
    WHERE a.txn_class = 'WIP ISSUE' AND a.quantity < 0 AND b.txn_class = 'WIP COMP' AND b.quantity > 0
      AND b.lot IS NOT NULL
), reached(item_id, lot, hops) USING KEY (item_id, lot) AS (
    SELECT DISTINCT item_id, lot, 0 FROM typed_txns WHERE txn_class = 'QUALITY HOLD' AND lot IS NOT NULL
    UNION ALL
    SELECT DISTINCT made_item, made_lot, hops + 1
    FROM reached JOIN links USING (item_id, lot)
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached seen WHERE seen.item_id = made_item AND seen.lot = made_lot)
)
SELECT item_id, lot, hops,
       coalesce(sum(onhand_qty) FILTER (subinventory IS DISTINCT FROM 'YIELD COMP'), 0) AS onhand_qty
FROM reached JOIN material_txns USING (item_id, lot)
GROUP BY ALL
