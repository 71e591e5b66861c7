-- The attributes by which accounting rules choose a movement's accounts.
-- uses: typed_txns, area_accounts
SELECT txn_id, coalesce(own.account_id, 0) AS subinventory_account, coalesce(maker.account_id, 0) AS absorption_account,
       txn_class, CASE WHEN known_type THEN producing_org END AS producing_org,
       (SELECT item_form FROM org_items i JOIN orgs o ON o.org_id = i.org_id AND o.org_id = o.master_org_id
        WHERE i.item_id = t.item_id) AS item_form
FROM typed_txns t
LEFT JOIN area_accounts own ON own.org_id = t.org_id AND own.subinventory = t.subinventory
LEFT JOIN area_accounts maker ON maker.org_code = t.producing_org AND maker.subinventory = 'RAW MTL'
