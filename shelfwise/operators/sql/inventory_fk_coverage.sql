SELECT count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product)) AS missing_product,
       count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM dim_store)) AS missing_store
FROM fact_inventory_position
