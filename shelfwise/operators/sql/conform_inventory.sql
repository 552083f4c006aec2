SELECT store_id, product_id, stock_on_hand, ingested_at, source_file FROM conformed_inventory
