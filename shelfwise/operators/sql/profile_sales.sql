s AS (SELECT CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS d, Units AS u FROM bronze_sales)
SELECT min(d) AS min_date, max(d) AS max_date, count(DISTINCT d) AS distinct_dates,
       count(*) FILTER (WHERE d IS NULL) AS invalid_dates, CAST(sum(u) AS BIGINT) AS total_units,
       CAST(min(u) AS INTEGER) AS min_units, CAST(max(u) AS INTEGER) AS max_units,
       count(*) FILTER (WHERE u <= 0) AS non_positive_units, count(*) FILTER (WHERE u IS NULL) AS invalid_units
FROM s
