SELECT s.store_id, p.product_id
FROM (SELECT DISTINCT Store_ID AS store_id FROM bronze_stores WHERE Store_ID IS NOT NULL) s
CROSS JOIN (SELECT DISTINCT Product_ID AS product_id FROM bronze_products WHERE Product_ID IS NOT NULL) p
WHERE NOT EXISTS (SELECT 1 FROM bronze_inventory i WHERE i.Store_ID = s.store_id AND i.Product_ID = p.product_id)
