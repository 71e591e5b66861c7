-- Corrections served one turn at a time: once all that pass their check, once only those of accepted events.
-- uses: judged_events
WITH RECURSIVE demands AS (
    SELECT *, row_number() OVER (PARTITION BY scope, shipment_id ORDER BY event_id, line_pos) AS turn
    FROM (SELECT c.*, parent_receipt_num, unnest(CASE WHEN accepted THEN ['all', 'accepted'] ELSE ['all'] END) AS scope
          FROM check_receipt_corrections c JOIN event_lines USING (event_id, line_pos)
          JOIN judged_events USING (event_id)
          WHERE verdict = 'OK')
), turns(scope, shipment_id, turn, rcv_txn_id, legacy_receipt_num, had, drawn) AS (
    SELECT scope, shipment_id, 0::BIGINT, rcv_txn_id, legacy_receipt_num,
           line_received::DECIMAL(38, 3), 0::DECIMAL(38, 3)
    FROM receipt_history JOIN demands USING (shipment_id) WHERE txn_type = 'DELIVER' AND line_received > 0 AND turn = 1
    UNION ALL
    SELECT scope, shipment_id, turn, rcv_txn_id, legacy_receipt_num, has, least(offer, greatest(
               0, requested + offer - sum(offer) OVER (PARTITION BY scope, shipment_id ORDER BY rcv_txn_id DESC)))
    FROM (SELECT d.scope, d.shipment_id, d.turn, rcv_txn_id, legacy_receipt_num, requested, had - drawn AS has,
                 CASE WHEN parent_receipt_num IS NULL OR parent_receipt_num = legacy_receipt_num
                      THEN has ELSE 0 END AS offer
          FROM turns t JOIN demands d ON d.scope = t.scope AND d.shipment_id = t.shipment_id AND d.turn = t.turn + 1)
), draws AS (
    SELECT scope, event_id, line_pos, rcv_txn_id AS delivery_txn_id, shipment_id, (-drawn)::DECIMAL(18, 3) AS quantity
    FROM turns JOIN demands USING (scope, shipment_id, turn) WHERE drawn > 0
)
SELECT *, 'DELIVER' AS parent_type, delivery_txn_id AS parent_txn_id FROM draws
UNION ALL
SELECT draws.*, 'RECEIVE', max(r.rcv_txn_id)
FROM draws JOIN receipt_history d ON d.rcv_txn_id = delivery_txn_id
JOIN receipt_history r ON r.shipment_line_id = d.shipment_line_id AND r.txn_type = 'RECEIVE'
GROUP BY ALL
