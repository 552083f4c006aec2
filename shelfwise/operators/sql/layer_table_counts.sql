SELECT 'silver' AS layer, 'silver_products' AS table_name, count(*) AS row_count FROM conformed_products
UNION ALL SELECT 'silver', 'silver_stores', count(*) FROM conformed_stores
UNION ALL SELECT 'silver', 'silver_inventory_position', count(*) FROM conformed_inventory
UNION ALL SELECT 'silver', 'silver_calendar', count(*) FROM conformed_calendar
UNION ALL SELECT 'silver', 'silver_sales', count(*) FROM silver_sales
UNION ALL SELECT 'gold', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'gold', 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'gold', 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'gold', 'fact_inventory_position', count(*) FROM fact_inventory_position
