-- Both legacy spellings, in upper case, of every day from 1900 to 2099.
WITH days AS (SELECT d::DATE AS day FROM range(DATE '1900-01-01', DATE '2100-01-01', INTERVAL 1 DAY) r(d))
SELECT upper(strftime(day, '%d-%b-%Y')) AS spelling, day FROM days
UNION ALL
SELECT upper(strftime(day, '%d-%b-%y')), day FROM days WHERE year(day) BETWEEN 1950 AND 2049
