-- The derived fields of new staging rows.
-- uses: derived_staging
SELECT source_header_id, org_id, dest_org_id, item_id, subinventory, dest_subinventory, type_code, account_segments,
       dsp_segment3 AS producing_org,
       CASE WHEN regexp_full_match(dst_segment5, '[0-9]{1,18}') THEN try_cast(dst_segment5 AS BIGINT) END AS pallet,
       CASE WHEN txn_class = 'BATCH COMP' THEN 'Y' ELSE batch_complete END AS batch_complete,
       CASE WHEN regexp_full_match(batch_completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(batch_completion_date AS DATE) END AS completion_date
FROM derived_staging WHERE is_new
