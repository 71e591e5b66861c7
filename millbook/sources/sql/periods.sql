-- The accounting calendar.
SELECT code AS period_code, tag AS period_status, start_date, end_date FROM lookups WHERE lookup_type = 'PERIOD'
