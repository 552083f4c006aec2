SELECT _source_file AS source_file, count(DISTINCT _ingested_at) AS deliveries, count(*) AS row_count,
       CAST(sum(Units) AS BIGINT) AS total_units,
       count(*) FILTER (WHERE d < m) AS late_rows, count(*) FILTER (WHERE d IS NULL) AS undated_rows
FROM (SELECT *, CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS d,
             CAST(try_strptime(regexp_extract(_source_file, '([0-9]{4}_[0-9]{2})', 1), '%Y_%m') AS DATE) AS m
      FROM bronze_sales)
GROUP BY _source_file
