a AS (SELECT count(*) AS row_count, count(*) FILTER (WHERE sale_id IS NULL) AS null_id,
             count(sale_id) - count(DISTINCT sale_id) AS dup,
             count(*) FILTER (WHERE sale_date IS NULL) AS no_date,
             count(*) FILTER (WHERE units IS NULL) AS no_units,
             count(*) FILTER (WHERE store_id IS NULL) AS no_store,
             count(*) FILTER (WHERE product_id IS NULL) AS no_product,
             count(*) FILTER (WHERE units <= 0) AS nonpos,
             count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM conformed_stores WHERE store_id IS NOT NULL)) AS os,
             count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM conformed_products WHERE product_id IS NOT NULL)) AS op
      FROM silver_sales)
SELECT 'row_count' AS "check", row_count AS observed, true AS blocking, row_count > 0 AS passed FROM a
UNION ALL SELECT 'null_sale_id', null_id, true, null_id = 0 FROM a
UNION ALL SELECT 'duplicate_sale_id', dup, true, dup = 0 FROM a
UNION ALL SELECT 'unparsed_date', no_date, true, no_date = 0 FROM a
UNION ALL SELECT 'null_units', no_units, true, no_units = 0 FROM a
UNION ALL SELECT 'null_store_id', no_store, true, no_store = 0 FROM a
UNION ALL SELECT 'null_product_id', no_product, true, no_product = 0 FROM a
UNION ALL SELECT 'non_positive_units', nonpos, true, nonpos = 0 FROM a
UNION ALL SELECT 'orphan_store', os, true, os = 0 FROM a
UNION ALL SELECT 'orphan_product', op, true, op = 0 FROM a
