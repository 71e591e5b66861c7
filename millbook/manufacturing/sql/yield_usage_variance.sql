-- Each batch's difference split into yield and usage variance.
-- uses: batch_wip_activity
WITH booked AS (
    SELECT batch_id, sum(amount) AS difference, sum(quantity) FILTER (txn_class = 'WIP COMP') AS completed
    FROM batch_wip_activity GROUP BY ALL
), judged AS (
    SELECT *, (batch_size - yield_qty) * unit_cost AS shortfall,
           sum((batch_size - yield_qty) * unit_cost) OVER batch AS all_shortfall, sum(batch_size) OVER batch AS planned,
           CASE WHEN coalesce(completed, 0) <> sum(yield_qty) OVER batch THEN 'ERROR'
                WHEN coalesce(batch_complete, 'Y') <> 'Y' THEN 'N/A' ELSE 'OK' END AS status
    FROM batch_yield LEFT JOIN booked USING (batch_id)
    WINDOW batch AS (PARTITION BY batch_id)
)
SELECT batch_id, item_id, yield_qty, batch_size, unit_cost, status,
       CASE WHEN status = 'OK' THEN coalesce(difference, 0) END AS total_difference,
       CASE WHEN status = 'OK' THEN shortfall END AS yield_var,
       CASE WHEN status = 'OK' AND batch_size IS NOT NULL
            THEN coalesce((total_difference - all_shortfall)::DOUBLE * batch_size / nullif(planned, 0), 0)
       END AS usage_var
FROM judged
