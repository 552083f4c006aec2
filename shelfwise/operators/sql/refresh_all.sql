gp AS (SELECT count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_id,
             count(product_id) - count(DISTINCT product_id) AS dup_id,
             count(*) FILTER (WHERE product_cost IS NULL) AS uc, count(*) FILTER (WHERE product_price IS NULL) AS up,
             count(*) FILTER (WHERE product_price < product_cost) AS below FROM conformed_products),
gs AS (SELECT count(*) AS row_count, count(*) FILTER (WHERE store_id IS NULL) AS null_id,
             count(store_id) - count(DISTINCT store_id) AS dup_id,
             count(*) FILTER (WHERE store_name IS NULL OR length(trim(store_name, ' ')) = 0) AS no_name,
             count(*) FILTER (WHERE store_open_date IS NULL) AS no_date FROM conformed_stores),
gi AS (SELECT count(*) AS row_count,
             count(*) FILTER (WHERE store_id IS NULL OR product_id IS NULL) AS null_key,
             count(*) FILTER (WHERE store_id IS NOT NULL AND product_id IS NOT NULL)
               - (SELECT count(*) FROM (SELECT DISTINCT store_id, product_id FROM conformed_inventory
                                        WHERE store_id IS NOT NULL AND product_id IS NOT NULL)) AS dup,
             count(*) FILTER (WHERE stock_on_hand IS NULL) AS unparsed,
             count(*) FILTER (WHERE stock_on_hand < 0) AS neg,
             count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM conformed_stores WHERE store_id IS NOT NULL)) AS os,
             count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM conformed_products WHERE product_id IS NOT NULL)) AS op,
             count(*) FILTER (WHERE stock_on_hand = 0) AS zero
      FROM conformed_inventory),
gc AS (SELECT count(*) AS row_count, count(*) FILTER (WHERE calendar_date IS NULL) AS unparsed,
             count(calendar_date) - count(DISTINCT calendar_date) AS dup,
             min(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date)) AS lo,
             max(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date)) AS hi
      FROM conformed_calendar),
gsa AS (SELECT count(*) AS row_count, count(*) FILTER (WHERE sale_id IS NULL) AS null_id,
             count(sale_id) - count(DISTINCT sale_id) AS dup,
             count(*) FILTER (WHERE sale_date IS NULL) AS no_date,
             count(*) FILTER (WHERE units IS NULL) AS no_units,
             count(*) FILTER (WHERE store_id IS NULL) AS no_store,
             count(*) FILTER (WHERE product_id IS NULL) AS no_product,
             count(*) FILTER (WHERE units <= 0) AS nonpos,
             count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM conformed_stores WHERE store_id IS NOT NULL)) AS os,
             count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM conformed_products WHERE product_id IS NOT NULL)) AS op
      FROM silver_sales),
silver_checks AS (
SELECT 'silver_products' AS table_name, 'row_count' AS "check", row_count AS observed, true AS blocking, row_count > 0 AS passed FROM gp
UNION ALL SELECT 'silver_products', 'null_product_id', null_id, true, null_id = 0 FROM gp
UNION ALL SELECT 'silver_products', 'duplicate_product_id', dup_id, true, dup_id = 0 FROM gp
UNION ALL SELECT 'silver_products', 'unparsed_cost', uc, true, uc = 0 FROM gp
UNION ALL SELECT 'silver_products', 'unparsed_price', up, true, up = 0 FROM gp
UNION ALL SELECT 'silver_products', 'price_below_cost', below, false, below = 0 FROM gp
UNION ALL
SELECT 'silver_stores' AS table_name, 'row_count' AS "check", row_count AS observed, true AS blocking, row_count > 0 AS passed FROM gs
UNION ALL SELECT 'silver_stores', 'null_store_id', null_id, true, null_id = 0 FROM gs
UNION ALL SELECT 'silver_stores', 'duplicate_store_id', dup_id, true, dup_id = 0 FROM gs
UNION ALL SELECT 'silver_stores', 'missing_store_name', no_name, true, no_name = 0 FROM gs
UNION ALL SELECT 'silver_stores', 'unparsed_open_date', no_date, true, no_date = 0 FROM gs
UNION ALL
SELECT 'silver_inventory_position' AS table_name, 'row_count' AS "check", row_count AS observed, true AS blocking, row_count > 0 AS passed FROM gi
UNION ALL SELECT 'silver_inventory_position', 'null_key', null_key, true, null_key = 0 FROM gi
UNION ALL SELECT 'silver_inventory_position', 'duplicate_position', dup, true, dup = 0 FROM gi
UNION ALL SELECT 'silver_inventory_position', 'unparsed_stock', unparsed, true, unparsed = 0 FROM gi
UNION ALL SELECT 'silver_inventory_position', 'negative_stock', neg, true, neg = 0 FROM gi
UNION ALL SELECT 'silver_inventory_position', 'orphan_store', os, true, os = 0 FROM gi
UNION ALL SELECT 'silver_inventory_position', 'orphan_product', op, true, op = 0 FROM gi
UNION ALL SELECT 'silver_inventory_position', 'zero_stock', zero, false, true FROM gi
UNION ALL
SELECT 'silver_calendar' AS table_name, 'row_count' AS "check", row_count AS observed, true AS blocking, row_count > 0 AS passed FROM gc
UNION ALL SELECT 'silver_calendar', 'unparsed_date', unparsed, true, unparsed = 0 FROM gc
UNION ALL SELECT 'silver_calendar', 'duplicate_date', dup, true, dup = 0 FROM gc
UNION ALL SELECT 'silver_calendar', 'min_date', lo, false, true FROM gc
UNION ALL SELECT 'silver_calendar', 'max_date', hi, false, true FROM gc
UNION ALL
SELECT 'silver_sales' AS table_name, 'row_count' AS "check", row_count AS observed, true AS blocking, row_count > 0 AS passed FROM gsa
UNION ALL SELECT 'silver_sales', 'null_sale_id', null_id, true, null_id = 0 FROM gsa
UNION ALL SELECT 'silver_sales', 'duplicate_sale_id', dup, true, dup = 0 FROM gsa
UNION ALL SELECT 'silver_sales', 'unparsed_date', no_date, true, no_date = 0 FROM gsa
UNION ALL SELECT 'silver_sales', 'null_units', no_units, true, no_units = 0 FROM gsa
UNION ALL SELECT 'silver_sales', 'null_store_id', no_store, true, no_store = 0 FROM gsa
UNION ALL SELECT 'silver_sales', 'null_product_id', no_product, true, no_product = 0 FROM gsa
UNION ALL SELECT 'silver_sales', 'non_positive_units', nonpos, true, nonpos = 0 FROM gsa
UNION ALL SELECT 'silver_sales', 'orphan_store', os, true, os = 0 FROM gsa
UNION ALL SELECT 'silver_sales', 'orphan_product', op, true, op = 0 FROM gsa),
gold_rows AS (SELECT * FROM silver_checks WHERE false)
SELECT * FROM silver_checks
UNION ALL
SELECT * FROM gold_rows WHERE NOT EXISTS (SELECT 1 FROM silver_checks WHERE blocking AND NOT passed)
