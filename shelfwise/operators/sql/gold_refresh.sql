k AS (
  SELECT 'dim_date' AS t, 1 AS o, count(*) AS n, count(*) FILTER (WHERE date_key IS NULL) AS nk,
         count(date_key) - count(DISTINCT date_key) AS dk FROM dim_date
  UNION ALL SELECT 'dim_product', 2, count(*), count(*) FILTER (WHERE product_id IS NULL),
         count(product_id) - count(DISTINCT product_id) FROM dim_product
  UNION ALL SELECT 'dim_store', 3, count(*), count(*) FILTER (WHERE store_id IS NULL),
         count(store_id) - count(DISTINCT store_id) FROM dim_store
  UNION ALL SELECT 'fact_sales', 4, count(*), count(*) FILTER (WHERE sale_id IS NULL),
         count(sale_id) - count(DISTINCT sale_id) FROM fact_sales
  UNION ALL SELECT 'fact_inventory_position', 5, count(*), count(*) FILTER (WHERE store_id IS NULL OR product_id IS NULL),
         count(*) FILTER (WHERE store_id IS NOT NULL AND product_id IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT store_id, product_id FROM fact_inventory_position
                                  WHERE store_id IS NOT NULL AND product_id IS NOT NULL))
  FROM fact_inventory_position),
c AS (SELECT (SELECT count(*) FROM silver_sales) AS ss, (SELECT count(*) FROM fact_sales) AS gs,
             (SELECT count(*) FROM conformed_inventory) AS si, (SELECT count(*) FROM fact_inventory_position) AS gi,
             (SELECT sum(units) FROM silver_sales) AS su, (SELECT sum(units) FROM fact_sales) AS gu),
n AS (SELECT count(*) FILTER (WHERE unit_price IS NULL OR unit_cost IS NULL OR sales_amount IS NULL
                              OR cost_amount IS NULL OR gross_profit IS NULL) AS fs FROM fact_sales),
ni AS (SELECT count(*) FILTER (WHERE inventory_cost_value IS NULL OR inventory_retail_value IS NULL) AS fi
       FROM fact_inventory_position)
SELECT 'gold' AS table_name, t || '.row_count' AS "check", n AS observed, true AS blocking, n > 0 AS passed FROM k
UNION ALL SELECT 'gold', t || '.null_key', nk, true, nk = 0 FROM k
UNION ALL SELECT 'gold', t || '.duplicate_key', dk, true, dk = 0 FROM k
UNION ALL SELECT 'gold', 'sales_rows', ss - gs, true, ss = gs FROM c
UNION ALL SELECT 'gold', 'inventory_rows', si - gi, true, si = gi FROM c
UNION ALL SELECT 'gold', 'sales_units', CAST(su - gu AS BIGINT), true, coalesce(su = gu, false) FROM c
UNION ALL SELECT 'gold', 'fact_sales.null_amount_rows', fs, true, fs = 0 FROM n
UNION ALL SELECT 'gold', 'fact_inventory_position.null_amount_rows', fi, true, fi = 0 FROM ni
UNION ALL SELECT t, 'row_count', n, false, true FROM k
