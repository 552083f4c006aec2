wk AS (
  SELECT CAST(date_trunc('week', f.sale_date) AS DATE) AS week_start_date,
         sum(CASE WHEN f.sale_date <= w.report_date THEN f.sales_amount END) AS revenue,
         sum(f.units) AS units, sum(f.gross_profit) AS gp, sum(f.sales_amount) AS amt
  FROM fact_sales f CROSS JOIN report w
  WHERE f.sale_date BETWEEN CAST(date_trunc('week', w.report_date) AS DATE) - INTERVAL 77 DAY
                        AND CAST(date_trunc('week', w.report_date) AS DATE) + INTERVAL 6 DAY
  GROUP BY 1)
SELECT CAST(isoyear(week_start_date) AS VARCHAR) || '-W' || lpad(CAST(week(week_start_date) AS VARCHAR), 2, '0') AS year_week,
       week_start_date, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(units AS BIGINT) AS units,
       CASE WHEN amt <> 0 THEN CAST(gp AS DOUBLE) / CAST(amt AS DOUBLE) END AS gross_margin_pct
FROM wk WHERE revenue IS NOT NULL
