ps AS (SELECT DISTINCT store_id FROM conformed_stores WHERE store_id IS NOT NULL),
pp AS (SELECT DISTINCT product_id FROM conformed_products WHERE product_id IS NOT NULL)
SELECT 'sales_store' AS relation, count(*) AS orphan_rows, count(DISTINCT store_id) AS orphan_keys
FROM silver_sales WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM ps)
UNION ALL SELECT 'sales_product', count(*), count(DISTINCT product_id)
FROM silver_sales WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM pp)
UNION ALL SELECT 'inventory_store', count(*), count(DISTINCT store_id)
FROM conformed_inventory WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM ps)
UNION ALL SELECT 'inventory_product', count(*), count(DISTINCT product_id)
FROM conformed_inventory WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM pp)
