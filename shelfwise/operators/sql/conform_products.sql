SELECT product_id, product_name, product_category, product_cost, product_price, ingested_at, source_file
FROM conformed_products
