one AS (SELECT min(store_id) AS store_id FROM dim_store HAVING count(store_id) = 1)
SELECT CAST(date_trunc('week', f.sale_date) AS DATE) AS week_start_date,
       CAST(isoyear(date_trunc('week', f.sale_date)) AS VARCHAR) || '-W' || lpad(CAST(week(date_trunc('week', f.sale_date)) AS VARCHAR), 2, '0') AS year_week,
       CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue
FROM fact_sales f CROSS JOIN report w
WHERE f.store_id IN (SELECT store_id FROM one)
  AND f.sale_date BETWEEN CAST(date_trunc('week', w.report_date) AS DATE) - INTERVAL 77 DAY AND w.report_date
GROUP BY ALL
