months AS (SELECT DISTINCT CAST(date_trunc('month', calendar_date) AS DATE) AS m FROM dim_date),
pairs AS (SELECT a.m, b.m AS e, s.store_id
          FROM months a JOIN months b ON b.m = a.m - INTERVAL 1 YEAR JOIN dim_store s ON s.store_open_date <= b.m),
sums AS (SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS m, sum(sales_amount) AS amount FROM fact_sales GROUP BY ALL),
g AS (SELECT p.m, count(*) AS stores, coalesce(sum(a.amount), 0) AS now, coalesce(sum(b.amount), 0) AS before
      FROM pairs p LEFT JOIN sums a ON a.store_id = p.store_id AND a.m = p.m
      LEFT JOIN sums b ON b.store_id = p.store_id AND b.m = p.e GROUP BY p.m)
SELECT strftime(m, '%Y-%m') AS year_month, stores, CAST(now AS DECIMAL(28,2)) AS revenue,
       CAST(before AS DECIMAL(28,2)) AS revenue_year_before, CASE WHEN before <> 0 THEN CAST((now - before) AS DOUBLE) / CAST(before AS DOUBLE) END AS growth_pct
FROM g
