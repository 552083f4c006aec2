SELECT 'fact_sales' AS table_name,
       count(*) FILTER (WHERE unit_price IS NULL OR unit_cost IS NULL OR sales_amount IS NULL OR cost_amount IS NULL OR gross_profit IS NULL) AS null_amount_rows,
       count(*) FILTER (WHERE unit_price IS NULL OR unit_cost IS NULL OR sales_amount IS NULL OR cost_amount IS NULL OR gross_profit IS NULL) = 0 AS passed
FROM fact_sales
UNION ALL
SELECT 'fact_inventory_position', count(*) FILTER (WHERE inventory_cost_value IS NULL OR inventory_retail_value IS NULL),
       count(*) FILTER (WHERE inventory_cost_value IS NULL OR inventory_retail_value IS NULL) = 0
FROM fact_inventory_position
