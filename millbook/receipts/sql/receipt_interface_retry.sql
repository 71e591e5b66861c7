-- Every event's state after a run on new and failed receipts.
-- uses: judged_events
WITH chosen AS (
    SELECT *, (NOT retired AND status IN ('U', 'E') AND receipt_header.status = status
               AND coalesce(attempts, 0) < 5) IS TRUE AS taken
    FROM judged_events
), tried AS (
    SELECT *, CASE WHEN retired THEN 'G' WHEN taken AND faulty THEN 'E' WHEN taken THEN 'P'
                   ELSE status END AS new_status,
           CASE WHEN taken AND faulty THEN coalesce(attempts, 0) + 1 ELSE attempts END AS tries
    FROM chosen
)
SELECT event_id, status AS old_status, taken AS selected, new_status,
       CASE WHEN tries >= 98 AND event_type = 'RECEIPT' AND created_ts >= DATE '2014-04-27'
                 AND new_status NOT IN ('I', 'G') THEN 1 ELSE tries END AS attempts
FROM tried
