SELECT CASE WHEN d IS NULL THEN 'undated' ELSE 'sales_' || strftime(d, '%Y_%m') END AS batch, count(*) AS row_count
FROM (SELECT CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS d FROM bronze_sales)
GROUP BY 1
