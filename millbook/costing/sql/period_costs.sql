-- Unit costs for each period of the calendar; a discrete cost also holds where there is no period.
-- uses: unit_costs, periods
SELECT u.* FROM unit_costs u WHERE period_code IN (SELECT period_code FROM periods)
UNION ALL
SELECT u.* REPLACE (unnest(list_append((SELECT list(period_code) FROM periods), NULL)) AS period_code)
FROM unit_costs u JOIN orgs o ON o.org_id = u.org_id AND o.process_enabled = 'N'
