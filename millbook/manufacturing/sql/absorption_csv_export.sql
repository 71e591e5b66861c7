-- The absorption report as numbered, formatted CSV lines.
-- uses: absorption
WITH formatted AS (
    SELECT a.*, i.description, list_transform(
        [labor, overhead, total_loh, yield_loss, total_earned],
        lambda x: concat('$', CASE WHEN x < 0 THEN '-' END, format('{:,}', floor(abs(x))::BIGINT),
                         right(x::VARCHAR, 7), '00')) AS money
    FROM absorption a JOIN material_txns t USING (txn_id) JOIN org_items i USING (item_id, org_id)
)
SELECT row_number() OVER (ORDER BY org_code, item_form NULLS LAST, item_number, batch_id, txn_id) AS row_no, txn_id,
       '=' || array_to_string(list_transform(
           [org_code, item_form, item_number, description, batch_id, money[1], labor_account, money[2],
            overhead_account, money[3], money[4], yield_account, money[5]],
           lambda field: concat('"', replace(field, '"', '""'), '"')), ',') AS csv_line
FROM formatted
