-- Events and lines that passed and failed each phase.
-- uses: judged_events, receipt_reconcile_import
SELECT *, total - passed AS failed FROM (
    SELECT 'VALIDATION' AS phase, 'EVENT' AS unit, count(*) AS total, count(*) FILTER (accepted) AS passed
    FROM judged_events WHERE selected
    UNION ALL
    SELECT 'VALIDATION', 'LINE', count(*), count(*) FILTER (accepted)
    FROM judged_events JOIN event_lines USING (event_id) WHERE selected AND pending
    UNION ALL
    SELECT 'IMPORT', 'EVENT', count(*), count(*) FILTER (new_status = 'I')
    FROM receipt_reconcile_import WHERE line_pos = 0
    UNION ALL
    SELECT 'IMPORT', 'LINE', count(*), count(*) FILTER (new_status = 'I')
    FROM receipt_reconcile_import JOIN event_lines USING (event_id, line_pos) WHERE status = 'P')
