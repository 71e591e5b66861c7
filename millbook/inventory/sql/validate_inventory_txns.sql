-- The verdict on each new staging row.
-- uses: judged_staging
SELECT source_header_id, status, errors FROM judged_staging WHERE is_new
