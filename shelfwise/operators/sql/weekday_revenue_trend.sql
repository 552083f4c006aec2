SELECT f.sale_date AS calendar_date, d.day_name, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(f.units) AS BIGINT) AS units,
       CASE WHEN sum(f.sales_amount) <> 0 THEN CAST(sum(f.gross_profit) AS DOUBLE) / CAST(sum(f.sales_amount) AS DOUBLE) END AS gross_margin_pct
FROM fact_sales f CROSS JOIN report w LEFT JOIN dim_date d ON f.date_key = d.date_key
WHERE f.sale_date BETWEEN w.cmp_start AND w.report_date
GROUP BY f.sale_date, d.day_name
