k AS (
  SELECT 'dim_date' AS t, count(*) AS n, count(*) FILTER (WHERE date_key IS NULL) AS nk,
         count(date_key) - count(DISTINCT date_key) AS dk FROM dim_date
  UNION ALL SELECT 'dim_product', count(*), count(*) FILTER (WHERE product_id IS NULL),
         count(product_id) - count(DISTINCT product_id) FROM dim_product
  UNION ALL SELECT 'dim_store', count(*), count(*) FILTER (WHERE store_id IS NULL),
         count(store_id) - count(DISTINCT store_id) FROM dim_store
  UNION ALL SELECT 'fact_sales', count(*), count(*) FILTER (WHERE sale_id IS NULL),
         count(sale_id) - count(DISTINCT sale_id) FROM fact_sales
  UNION ALL SELECT 'fact_inventory_position', count(*), count(*) FILTER (WHERE store_id IS NULL OR product_id IS NULL),
         count(*) FILTER (WHERE store_id IS NOT NULL AND product_id IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT store_id, product_id FROM fact_inventory_position
                                  WHERE store_id IS NOT NULL AND product_id IS NOT NULL))
  FROM fact_inventory_position)
SELECT t AS table_name, 'row_count' AS "check", n AS observed, true AS blocking, n > 0 AS passed FROM k
UNION ALL SELECT t, 'null_key', nk, true, nk = 0 FROM k
UNION ALL SELECT t, 'duplicate_key', dk, true, dk = 0 FROM k
