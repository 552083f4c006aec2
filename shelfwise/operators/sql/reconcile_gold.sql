SELECT 'dim_date_rows' AS validation_check, CAST(count(*) AS VARCHAR) AS actual_result FROM dim_date
UNION ALL SELECT 'dim_product_rows', CAST(count(*) AS VARCHAR) FROM dim_product
UNION ALL SELECT 'dim_store_rows', CAST(count(*) AS VARCHAR) FROM dim_store
UNION ALL SELECT 'fact_sales_rows', CAST(count(*) AS VARCHAR) FROM fact_sales
UNION ALL SELECT 'fact_inventory_position_rows', CAST(count(*) AS VARCHAR) FROM fact_inventory_position
UNION ALL SELECT 'distinct_sale_ids', CAST(count(DISTINCT sale_id) AS VARCHAR) FROM fact_sales
UNION ALL SELECT 'total_units', CAST(sum(units) AS VARCHAR) FROM fact_sales
UNION ALL SELECT 'first_sale_date', strftime(min(d.calendar_date), '%Y-%m-%d')
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
UNION ALL SELECT 'last_sale_date', strftime(max(d.calendar_date), '%Y-%m-%d')
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
