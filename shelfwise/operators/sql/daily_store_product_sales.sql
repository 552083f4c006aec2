SELECT sale_date, store_id, product_id, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(cost_amount) AS DECIMAL(28,2)) AS cost,
       CAST(sum(gross_profit) AS DECIMAL(28,2)) AS gross_profit, count(DISTINCT sale_id) AS transactions
FROM fact_sales GROUP BY sale_date, store_id, product_id
