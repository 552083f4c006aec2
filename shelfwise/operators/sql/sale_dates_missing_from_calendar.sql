s AS (SELECT CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS sale_date FROM bronze_sales)
SELECT sale_date, count(*) AS sales_rows FROM s
WHERE sale_date IS NOT NULL
  AND sale_date NOT IN (SELECT calendar_date FROM conformed_calendar WHERE calendar_date IS NOT NULL)
GROUP BY sale_date
