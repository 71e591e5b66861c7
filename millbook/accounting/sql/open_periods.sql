-- Opening JUL-24 in the process orgs.
-- uses: periods
WITH entries AS (
    SELECT org_code, unnest(org_periods, recursive := true) FROM orgs
), states AS (
    SELECT org_code, coalesce(max(status) FILTER (period_code = 'JUL-24'), 'Future') AS status_before,
           max(scheduled_close) AS last_close
    FROM orgs LEFT JOIN entries USING (org_code) WHERE process_enabled = 'Y' GROUP BY ALL
), actions AS (
    SELECT *, CASE WHEN status_before <> 'Future' THEN 'UNCHANGED'
                   WHEN last_close + 1 >= (SELECT start_date FROM periods WHERE period_code = 'JUL-24') THEN 'OPENED'
                   ELSE 'NOT_READY' END AS action
    FROM states
)
SELECT *, CASE WHEN action = 'OPENED' THEN 'Open' ELSE status_before END AS status_after FROM actions
