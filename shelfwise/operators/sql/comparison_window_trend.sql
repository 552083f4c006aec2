SELECT f.sale_date AS calendar_date, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue
FROM fact_sales f CROSS JOIN report w
WHERE f.sale_date BETWEEN w.cmp_start AND w.report_date
GROUP BY f.sale_date
