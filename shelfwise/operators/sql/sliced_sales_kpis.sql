SELECT CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(gross_profit) AS DECIMAL(28,2)) AS gross_profit,
       CASE WHEN sum(sales_amount) <> 0 THEN CAST(sum(gross_profit) AS DOUBLE) / CAST(sum(sales_amount) AS DOUBLE) END AS gross_margin_pct,
       count(DISTINCT sale_id) AS transaction_count,
       CASE WHEN count(DISTINCT sale_id) <> 0 THEN CAST(sum(sales_amount) AS DOUBLE) / count(DISTINCT sale_id) END AS avg_transaction_value,
       CASE WHEN count(DISTINCT sale_id) <> 0 THEN CAST(sum(units) AS DOUBLE) / count(DISTINCT sale_id) END AS avg_units_per_transaction
FROM fact_sales
