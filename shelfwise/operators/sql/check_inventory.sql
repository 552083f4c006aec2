a AS (SELECT count(*) AS row_count,
             count(*) FILTER (WHERE store_id IS NULL OR product_id IS NULL) AS null_key,
             count(*) FILTER (WHERE store_id IS NOT NULL AND product_id IS NOT NULL)
               - (SELECT count(*) FROM (SELECT DISTINCT store_id, product_id FROM conformed_inventory
                                        WHERE store_id IS NOT NULL AND product_id IS NOT NULL)) AS dup,
             count(*) FILTER (WHERE stock_on_hand IS NULL) AS unparsed,
             count(*) FILTER (WHERE stock_on_hand < 0) AS neg,
             count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM conformed_stores WHERE store_id IS NOT NULL)) AS os,
             count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM conformed_products WHERE product_id IS NOT NULL)) AS op,
             count(*) FILTER (WHERE stock_on_hand = 0) AS zero
      FROM conformed_inventory)
SELECT 'row_count' AS "check", row_count AS observed, true AS blocking, row_count > 0 AS passed FROM a
UNION ALL SELECT 'null_key', null_key, true, null_key = 0 FROM a
UNION ALL SELECT 'duplicate_position', dup, true, dup = 0 FROM a
UNION ALL SELECT 'unparsed_stock', unparsed, true, unparsed = 0 FROM a
UNION ALL SELECT 'negative_stock', neg, true, neg = 0 FROM a
UNION ALL SELECT 'orphan_store', os, true, os = 0 FROM a
UNION ALL SELECT 'orphan_product', op, true, op = 0 FROM a
UNION ALL SELECT 'zero_stock', zero, false, true FROM a
