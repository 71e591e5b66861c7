-- The rules that each new or failed staging row breaks.
-- uses: derived_staging, period_costs
WITH judged AS (
    SELECT source_header_id, is_new, concat(reason_code, '/', transaction_code) AS kind,
           CASE WHEN d.item_id IS NULL THEN ['ITEM_ORG']
                WHEN kind = 'TI/A' AND dest_warehouse IS NULL THEN ['DEST_REQUIRED']
                ELSE list_filter([
                    CASE WHEN type_code IS NULL THEN 'TYPE' END,
                    CASE WHEN transaction_quantity < 0 THEN 'QUANTITY' END,
                    CASE WHEN type_code IS NOT NULL AND kind IN ('RB/A', 'RS/A', 'PA/A') AND dsp_segment3 IS NULL
                         THEN 'PRODUCING_ORG' END,
                    CASE WHEN subinventory IS NULL THEN 'SUBINVENTORY' END,
                    CASE WHEN coalesce(c.accounting_cost, 0) = 0 THEN 'COST' END,
                    CASE WHEN account_segments IS NULL THEN 'ACCOUNT' END,
                    CASE WHEN dest_warehouse IS NOT NULL AND dest_org_id IS NULL THEN 'DEST_ORG' END,
                    CASE WHEN dest_org_id IS NOT NULL AND dest_subinventory IS NULL THEN 'DEST_SUBINVENTORY' END,
                    CASE WHEN dest_org_id IS NOT NULL AND kind IN ('TI/A', 'TO/D')
                          AND coalesce(dc.accounting_cost, 0) = 0 THEN 'DEST_COST' END
                ], lambda code: code IS NOT NULL) END AS errors
    FROM derived_staging d
    LEFT JOIN periods p ON transaction_date::DATE BETWEEN p.start_date AND p.end_date
    LEFT JOIN period_costs c ON c.item_id = d.item_id AND c.org_id = d.org_id AND c.period_code = p.period_code
    LEFT JOIN period_costs dc ON dc.item_id = d.item_id AND dc.org_id = d.dest_org_id AND dc.period_code = p.period_code
)
SELECT *, CASE WHEN len(errors) = 0 THEN 'PROCESSED' ELSE 'ERROR' END AS status FROM judged
