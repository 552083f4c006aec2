SELECT 'sales_rows' AS "check", (SELECT count(*) FROM silver_sales) AS silver_value,
       (SELECT count(*) FROM fact_sales) AS gold_value,
       (SELECT count(*) FROM silver_sales) = (SELECT count(*) FROM fact_sales) AS passed
UNION ALL SELECT 'inventory_rows', (SELECT count(*) FROM conformed_inventory), (SELECT count(*) FROM fact_inventory_position),
       (SELECT count(*) FROM conformed_inventory) = (SELECT count(*) FROM fact_inventory_position)
UNION ALL SELECT 'sales_units', (SELECT CAST(sum(units) AS BIGINT) FROM silver_sales), (SELECT CAST(sum(units) AS BIGINT) FROM fact_sales),
       coalesce((SELECT sum(units) FROM silver_sales) = (SELECT sum(units) FROM fact_sales), false)
