SELECT f.store_id, d.year_month, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(f.units) AS BIGINT) AS units, CAST(sum(f.gross_profit) AS DECIMAL(28,2)) AS gross_profit,
       CASE WHEN sum(f.sales_amount) <> 0 THEN CAST(sum(f.gross_profit) AS DOUBLE) / CAST(sum(f.sales_amount) AS DOUBLE) END AS gross_margin_pct,
       count(DISTINCT f.sale_id) AS transaction_count,
       CASE WHEN count(DISTINCT f.sale_id) <> 0 THEN CAST(sum(f.sales_amount) AS DOUBLE) / count(DISTINCT f.sale_id) END AS avg_transaction_value,
       CASE WHEN count(DISTINCT f.sale_id) <> 0 THEN CAST(sum(f.units) AS DOUBLE) / count(DISTINCT f.sale_id) END AS avg_units_per_transaction
FROM fact_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY f.store_id, d.year_month
