-- Made items start at cost 0 and are costed anew from their batches' inputs, ten times over.
-- uses: typed_txns, unit_costs
WITH RECURSIVE outputs AS (
    SELECT batch_id, item_id, sum(quantity) AS quantity, sum(sum(quantity)) OVER (PARTITION BY batch_id) AS batch_qty
    FROM typed_txns WHERE txn_class = 'WIP COMP' AND batch_id IS NOT NULL
    GROUP BY batch_id, item_id HAVING sum(quantity) > 0
), inputs AS (
    SELECT batch_id, item_id, -sum(quantity) AS quantity
    FROM typed_txns WHERE txn_class = 'WIP ISSUE' AND batch_id IS NOT NULL
    GROUP BY ALL HAVING sum(quantity) < 0
), bought AS (
    SELECT item_id, max(component_cost)::DOUBLE AS cost
    FROM unit_costs WHERE period_code IN ('JUN-24', 'ALL') GROUP BY ALL
), made(step, item_id, output_qty, cost) AS (
    SELECT 0, item_id, sum(quantity), 0::DOUBLE FROM outputs GROUP BY item_id
    UNION ALL
    SELECT m.step + 1, m.item_id, m.output_qty, coalesce(sum(b.worth * o.quantity / o.batch_qty), 0) / m.output_qty
    FROM made m
    JOIN outputs o USING (item_id)
    LEFT JOIN (
        SELECT batch_id, sum(quantity * coalesce(made.cost, bought.cost, 0)) AS worth
        FROM inputs LEFT JOIN made USING (item_id) LEFT JOIN bought USING (item_id) GROUP BY ALL
    ) b USING (batch_id)
    WHERE m.step < 10
    GROUP BY m.step, m.item_id, m.output_qty
)
SELECT item_id, output_qty, cost AS rolled_cost FROM made WHERE step = 10
