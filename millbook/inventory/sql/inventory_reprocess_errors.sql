-- The staging table after failed rows were requeued and all new rows judged.
-- uses: judged_staging
SELECT s.source_header_id, s.status_flag AS old_status, coalesce(j.status, s.status_flag) AS new_status, j.errors,
       CASE WHEN outbox.process_flag = 3 THEN 1 ELSE outbox.process_flag END AS outbox_flag
FROM inv_staging s LEFT JOIN judged_staging j USING (source_header_id)
