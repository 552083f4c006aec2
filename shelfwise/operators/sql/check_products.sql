a AS (SELECT count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_id,
             count(product_id) - count(DISTINCT product_id) AS dup_id,
             count(*) FILTER (WHERE product_cost IS NULL) AS uc, count(*) FILTER (WHERE product_price IS NULL) AS up,
             count(*) FILTER (WHERE product_price < product_cost) AS below FROM conformed_products)
SELECT 'row_count' AS "check", row_count AS observed, true AS blocking, row_count > 0 AS passed FROM a
UNION ALL SELECT 'null_product_id', null_id, true, null_id = 0 FROM a
UNION ALL SELECT 'duplicate_product_id', dup_id, true, dup_id = 0 FROM a
UNION ALL SELECT 'unparsed_cost', uc, true, uc = 0 FROM a
UNION ALL SELECT 'unparsed_price', up, true, up = 0 FROM a
UNION ALL SELECT 'price_below_cost', below, false, below = 0 FROM a
