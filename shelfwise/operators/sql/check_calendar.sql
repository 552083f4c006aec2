a AS (SELECT count(*) AS row_count, count(*) FILTER (WHERE calendar_date IS NULL) AS unparsed,
             count(calendar_date) - count(DISTINCT calendar_date) AS dup,
             min(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date)) AS lo,
             max(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date)) AS hi
      FROM conformed_calendar)
SELECT 'row_count' AS "check", row_count AS observed, true AS blocking, row_count > 0 AS passed FROM a
UNION ALL SELECT 'unparsed_date', unparsed, true, unparsed = 0 FROM a
UNION ALL SELECT 'duplicate_date', dup, true, dup = 0 FROM a
UNION ALL SELECT 'min_date', lo, false, true FROM a
UNION ALL SELECT 'max_date', hi, false, true FROM a
