g AS (
  SELECT p.product_category, d.year_month, sum(f.sales_amount) AS rev, sum(f.units) AS units,
         sum(f.gross_profit) AS gp, count(DISTINCT f.sale_id) AS tx
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id LEFT JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY ALL)
SELECT product_category, year_month, CAST(rev AS DECIMAL(28,2)) AS revenue, CAST(units AS BIGINT) AS units,
       CAST(gp AS DECIMAL(28,2)) AS gross_profit, CASE WHEN rev <> 0 THEN CAST(gp AS DOUBLE) / CAST(rev AS DOUBLE) END AS gross_margin_pct, tx AS transaction_count,
       CASE WHEN tx <> 0 THEN CAST(rev AS DOUBLE) / CAST(tx AS DOUBLE) END AS avg_transaction_value, CASE WHEN tx <> 0 THEN CAST(units AS DOUBLE) / CAST(tx AS DOUBLE) END AS avg_units_per_transaction
FROM g
