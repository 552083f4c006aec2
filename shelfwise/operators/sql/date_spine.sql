b AS (SELECT min(calendar_date) AS lo, max(calendar_date) AS hi FROM conformed_calendar)
SELECT CAST(t.d AS DATE) AS date, CAST(year(t.d) AS INTEGER) AS year, CAST(month(t.d) AS INTEGER) AS month_number,
       strftime(t.d, '%B') AS month_name, CAST(quarter(t.d) AS INTEGER) AS quarter_number,
       'Qtr ' || CAST(quarter(t.d) AS VARCHAR) AS quarter_label, CAST(day(t.d) AS INTEGER) AS day_of_month
FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
